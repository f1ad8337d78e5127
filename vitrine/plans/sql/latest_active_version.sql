-- Expected result of the latest_active_version job, in DuckDB SQL over the stored tables.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY anonymized_listing_id ORDER BY (CASE WHEN regexp_matches(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 2) || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 3) || CASE WHEN regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z', ' UTC') THEN '+00:00' ELSE regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) DESC NULLS LAST, (state || city || neighborhood IS NOT NULL) DESC, anonymized_listing_id ASC NULLS FIRST, status ASC NULLS FIRST, unit_type ASC NULLS FIRST, price ASC NULLS FIRST, usable_areas ASC NULLS FIRST, total_areas ASC NULLS FIRST, ceiling_height ASC NULLS FIRST, bathrooms ASC NULLS FIRST, bedrooms ASC NULLS FIRST, suites ASC NULLS FIRST, parking_spaces ASC NULLS FIRST, floors ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, neighborhood ASC NULLS FIRST, zip_code ASC NULLS FIRST, amenities ASC NULLS FIRST, description ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, dt ASC NULLS FIRST, month ASC NULLS FIRST) AS rn FROM listing_versions WHERE status = 'ACTIVE') WHERE rn = 1)
SELECT * REPLACE ((CASE WHEN regexp_matches(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 2) || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 3) || CASE WHEN regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z', ' UTC') THEN '+00:00' ELSE regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS updated_at) FROM latest
