-- Expected result of the daily_volume_report job, in DuckDB SQL over the stored tables.
WITH kept AS (WITH active AS (SELECT DISTINCT anonymized_listing_id FROM listing_versions WHERE status = 'ACTIVE'),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY anonymized_listing_id ORDER BY (CASE WHEN regexp_matches(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 2) || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 3) || CASE WHEN regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z', ' UTC') THEN '+00:00' ELSE regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) DESC NULLS LAST, (state || city || neighborhood IS NOT NULL) DESC, anonymized_listing_id ASC NULLS FIRST, status ASC NULLS FIRST, unit_type ASC NULLS FIRST, price ASC NULLS FIRST, usable_areas ASC NULLS FIRST, total_areas ASC NULLS FIRST, ceiling_height ASC NULLS FIRST, bathrooms ASC NULLS FIRST, bedrooms ASC NULLS FIRST, suites ASC NULLS FIRST, parking_spaces ASC NULLS FIRST, floors ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, neighborhood ASC NULLS FIRST, zip_code ASC NULLS FIRST, amenities ASC NULLS FIRST, description ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, dt ASC NULLS FIRST, month ASC NULLS FIRST) AS rn FROM listing_versions WHERE status = 'ACTIVE') WHERE rn = 1),
located AS (SELECT anonymized_listing_id FROM latest WHERE state IS NOT NULL AND city IS NOT NULL AND neighborhood IS NOT NULL),
ev AS (SELECT *, NULLIF(trim(anonymized_user_id, ' '), '') AS u, NULLIF(trim(anonymized_anonymous_id, ' '), '') AS a, NULLIF(trim(anonymized_listing_id, ' '), '') AS l, (CASE WHEN regexp_matches(trim(collector_timestamp, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(collector_timestamp, ' '), '[0-9]') AND TRY_CAST(regexp_extract(trim(collector_timestamp, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(collector_timestamp, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(TRY_CAST(regexp_extract(trim(collector_timestamp, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(collector_timestamp, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT)) END) AS event_ts FROM interactions WHERE anonymized_listing_id IN (SELECT anonymized_listing_id FROM active)),
pairs AS (SELECT a, u, count(*) AS n, min(event_ts) AS first_ts FROM ev GROUP BY a, u),
prof AS (SELECT a, CAST(count(u) AS INTEGER) AS n_users, min(u) AS min_user, first(u ORDER BY n DESC, u) FILTER (WHERE u IS NOT NULL) AS top_user, first(u ORDER BY first_ts NULLS LAST, u) FILTER (WHERE u IS NOT NULL) AS fill_user FROM pairs GROUP BY a),
uni AS (SELECT ev.*, COALESCE(ev.u, CASE WHEN ev.a IS NOT NULL AND p.n_users BETWEEN 1 AND 7 THEN p.min_user END, p.fill_user, ev.a) AS unified FROM ev LEFT JOIN prof p ON ev.a IS NOT DISTINCT FROM p.a)
SELECT * FROM uni WHERE l IN (SELECT anonymized_listing_id FROM located) AND unified IS NOT NULL AND anonymized_session_id IS NOT NULL)
SELECT CAST(dt AS DATE) AS dt, count(*) AS count FROM kept WHERE CAST(dt AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-03-01' GROUP BY 1 ORDER BY 1
