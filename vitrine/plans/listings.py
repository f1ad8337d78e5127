"""Jobs over raw listing versions: filters, typing, newest version, keys and lookups.

Each job takes the session and the folder holding the tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.columns import LISTING_ID
from vitrine.functions import clean_number_text, number_or_zero, parse_string_list, tolerant_int
from vitrine.operators.filters import exclude_status, keep_active, key_lookup, most_frequent_key, require_columns
from vitrine.operators.typing import (
    add_postal_code,
    normalize_places,
    parse_timestamp_columns,
    type_amounts,
    type_counts,
    type_times,
)
from vitrine.plans.common import latest_active, listing_key_map as key_map_of, read_table


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_versions")


def status_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Listing versions without DRAFT, BLOCKED or missing status."""
    return exclude_status(_versions(spark, folder))


def active_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Listing versions whose status is exactly ACTIVE."""
    return keep_active(_versions(spark, folder))


def located_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Listing versions with non-NULL state, city and neighborhood."""
    return require_columns(_versions(spark, folder))


def listing_amount_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Price, areas and ceiling height typed as double by keeping digits and dots."""
    typed = type_amounts(_versions(spark, folder))
    return typed.select(LISTING_ID, "updated_at", "price", "usable_areas", "total_areas", "ceiling_height")


def listing_count_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Room, parking and floor counts typed leniently as int."""
    typed = type_counts(_versions(spark, folder))
    return typed.select(LISTING_ID, "updated_at", "bathrooms", "bedrooms", "suites", "parking_spaces", "floors")


def listing_time_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot date and creation and update times typed."""
    raw = _versions(spark, folder).withColumn("raw_updated_at", F.col("updated_at"))
    return type_times(raw).select(LISTING_ID, "raw_updated_at", "dt", "created_at", "updated_at")


def multi_format_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """created_at, updated_at and published_at parsed from several formats; absent columns skipped."""
    raw = _versions(spark, folder).withColumn("raw_updated_at", F.col("updated_at"))
    parsed = parse_timestamp_columns(raw, ["created_at", "updated_at", "published_at"])
    return parsed.select(LISTING_ID, "raw_updated_at", "created_at", "updated_at")


def place_text_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """State, city and neighborhood lower-cased with single spaces."""
    return normalize_places(_versions(spark, folder)).select(LISTING_ID, "state", "city", "neighborhood")


def postal_code_digits(spark: SparkSession, folder: str) -> DataFrame:
    """The postal-code key: digits of the typed zip code."""
    return add_postal_code(_versions(spark, folder)).select(LISTING_ID, "zip_code", "cep")


def latest_active_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's newest ACTIVE version, ``updated_at`` typed."""
    return latest_active(_versions(spark, folder))


def amenity_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Amenity list literals parsed into sets."""
    versions = _versions(spark, folder)
    return versions.select(LISTING_ID, "amenities", parse_string_list("amenities").alias("amenity_set"))


def listing_lookup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of one listing: the id with the most versions (ties: smallest id)."""
    versions = _versions(spark, folder)
    return key_lookup(versions, most_frequent_key(versions, LISTING_ID), LISTING_ID)


def listing_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Dense integer keys for listings with an active version."""
    return key_map_of(_versions(spark, folder))


def number_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Price and usable area text without whitespace, with dots for commas."""
    versions = _versions(spark, folder)
    return versions.select(
        LISTING_ID,
        "price",
        clean_number_text("price").alias("price_clean"),
        "usable_areas",
        clean_number_text("usable_areas").alias("usable_areas_clean"),
    )


def tolerant_int_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Room and parking counts parsed tolerantly as rounded, saturating ints."""
    versions = _versions(spark, folder)
    return versions.select(LISTING_ID, *[tolerant_int(c).alias(c) for c in ["bedrooms", "bathrooms", "suites", "parking_spaces"]])


def numeric_feature_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric similarity features read as plain numbers, with 0.0 for anything else."""
    cols = ["price", "usable_areas", "total_areas", "bedrooms", "bathrooms", "suites", "parking_spaces"]
    return _versions(spark, folder).select(LISTING_ID, *[number_or_zero(c).alias(c) for c in cols])
