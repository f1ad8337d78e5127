-- Expected result of the listing_time_typing job, in DuckDB SQL over the stored tables.
SELECT anonymized_listing_id, updated_at AS raw_updated_at, (CASE WHEN regexp_matches(dt, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$') THEN TRY_CAST(regexp_extract(dt, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1) AS DATE) END) AS dt, (CASE WHEN regexp_matches(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 2) || regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 3) || CASE WHEN regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z', ' UTC') THEN '+00:00' ELSE regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS created_at, (CASE WHEN regexp_matches(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 2) || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 3) || CASE WHEN regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z', ' UTC') THEN '+00:00' ELSE regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS updated_at FROM listing_versions
