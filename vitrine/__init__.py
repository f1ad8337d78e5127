"""vitrine: Spark jobs that turn raw real-estate catalogue exports and clickstream events
into clean, keyed tables for recommendation and analytics."""

__version__ = "0.1.0"
