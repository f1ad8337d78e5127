-- Expected result of the listing_price_history job, in DuckDB SQL over the stored tables.
WITH snap AS (SELECT * EXCLUDE (rn) FROM (SELECT anonymized_listing_id, (CASE WHEN regexp_matches(dt, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$') THEN TRY_CAST(regexp_extract(dt, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1) AS DATE) END) AS snapshot_dt, (CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END) AS price, row_number() OVER (PARTITION BY anonymized_listing_id, (CASE WHEN regexp_matches(dt, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$') THEN TRY_CAST(regexp_extract(dt, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1) AS DATE) END) ORDER BY (CASE WHEN regexp_matches(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 2) || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 3) || CASE WHEN regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z', ' UTC') THEN '+00:00' ELSE regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) DESC NULLS LAST, status ASC NULLS FIRST, dt ASC NULLS FIRST, price ASC NULLS FIRST, usable_areas ASC NULLS FIRST, bedrooms ASC NULLS FIRST) AS rn FROM listing_versions WHERE (CASE WHEN regexp_matches(dt, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$') THEN TRY_CAST(regexp_extract(dt, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1) AS DATE) END) IS NOT NULL) WHERE rn = 1)
SELECT anonymized_listing_id, snapshot_dt, previous_price, price, (price - previous_price) / previous_price AS change FROM (SELECT anonymized_listing_id, snapshot_dt, lag(price) OVER (PARTITION BY anonymized_listing_id ORDER BY snapshot_dt) AS previous_price, price FROM snap WHERE price IS NOT NULL) WHERE previous_price IS NOT NULL AND price <> previous_price
