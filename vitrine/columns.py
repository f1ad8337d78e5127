"""Column names of the raw exports and of the processed tables."""

LISTING_ID = "anonymized_listing_id"
USER_ID = "anonymized_user_id"
ANONYMOUS_ID = "anonymized_anonymous_id"
SESSION_ID = "anonymized_session_id"
COLLECTOR_TS = "collector_timestamp"

# Raw interaction export, in file order.
INTERACTION_COLUMNS = [
    "anonymized_listing_id",
    "anonymized_user_id",
    "anonymized_anonymous_id",
    "anonymized_session_id",
    "collector_timestamp",
    "event_type",
    "usage_types",
    "is_bot",
    "browser_family",
    "event_date",
    "month",
    "dt",
]

# Raw listing-version export, in file order.
LISTING_COLUMNS = [
    "anonymized_listing_id",
    "status",
    "unit_type",
    "price",
    "usable_areas",
    "total_areas",
    "ceiling_height",
    "bathrooms",
    "bedrooms",
    "suites",
    "parking_spaces",
    "floors",
    "state",
    "city",
    "neighborhood",
    "zip_code",
    "amenities",
    "description",
    "created_at",
    "updated_at",
    "dt",
    "month",
]

# Postal-code lookup columns, in file order.
LOOKUP_COLUMNS = [
    "cep",
    "state",
    "city",
    "neighborhood",
    "street",
    "service",
    "location_type",
    "longitude",
    "latitude",
    "raw_data_json",
]

# Lookup columns that replace a listing's location.
PLACE_COLUMNS = ["state", "city", "neighborhood", "street", "longitude", "latitude"]

AMOUNT_COLUMNS = ["price", "usable_areas", "total_areas", "ceiling_height"]
COUNT_COLUMNS = ["bathrooms", "bedrooms", "suites", "parking_spaces", "floors"]
LOCATION_COLUMNS = ["state", "city", "neighborhood"]
