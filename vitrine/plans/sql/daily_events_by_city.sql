-- Expected result of the daily_events_by_city job, in DuckDB SQL over the stored tables.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY anonymized_listing_id ORDER BY (CASE WHEN regexp_matches(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 2) || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 3) || CASE WHEN regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z', ' UTC') THEN '+00:00' ELSE regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) DESC NULLS LAST, (state || city || neighborhood IS NOT NULL) DESC, anonymized_listing_id ASC NULLS FIRST, status ASC NULLS FIRST, unit_type ASC NULLS FIRST, price ASC NULLS FIRST, usable_areas ASC NULLS FIRST, total_areas ASC NULLS FIRST, ceiling_height ASC NULLS FIRST, bathrooms ASC NULLS FIRST, bedrooms ASC NULLS FIRST, suites ASC NULLS FIRST, parking_spaces ASC NULLS FIRST, floors ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, neighborhood ASC NULLS FIRST, zip_code ASC NULLS FIRST, amenities ASC NULLS FIRST, description ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, dt ASC NULLS FIRST, month ASC NULLS FIRST) AS rn FROM listing_versions WHERE status = 'ACTIVE') WHERE rn = 1),
needed AS (SELECT DISTINCT regexp_replace(zip_code, '[^0-9]', '', 'g') AS cep FROM latest WHERE state IS NOT NULL AND city IS NOT NULL AND neighborhood IS NOT NULL),
geo AS (SELECT COALESCE(cep, '') AS cep, COALESCE(state, '') AS state, COALESCE(city, '') AS city, COALESCE(neighborhood, '') AS neighborhood, COALESCE(street, '') AS street, COALESCE(service, '') AS service, COALESCE(location_type, '') AS location_type, COALESCE(longitude, '') AS longitude, COALESCE(latitude, '') AS latitude, COALESCE(raw_data_json, '') AS raw_data_json FROM geo_cache),
newcodes AS (SELECT cep FROM needed WHERE cep IS NOT NULL AND cep <> '' AND cep NOT IN (SELECT cep FROM geo)),
lr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cep_requested ORDER BY fetched_at DESC, response_id DESC) AS rn FROM geocode_responses WHERE cep_requested IN (SELECT cep FROM newcodes)) WHERE rn = 1),
answered AS (SELECT response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.cep') ELSE cep_requested END AS cep, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.state') ELSE '' END AS state, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.city') ELSE '' END AS city, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.neighborhood') ELSE '' END AS neighborhood, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.street') ELSE '' END AS street, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.service') ELSE '' END AS service, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.location.type') ELSE '' END AS location_type, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN NULLIF(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.location.coordinates.longitude'), '') ELSE '' END AS longitude, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN NULLIF(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.location.coordinates.latitude'), '') ELSE '' END AS latitude, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN body ELSE '' END AS raw_data_json FROM lr),
filler AS (SELECT cep, '' AS state, '' AS city, '' AS neighborhood, '' AS street, '' AS service, '' AS location_type, '' AS longitude, '' AS latitude, '' AS raw_data_json, NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS response_id FROM newcodes WHERE cep NOT IN (SELECT cep_requested FROM lr))
, allrows AS (SELECT *, 0 AS prio, NULL::TIMESTAMPTZ AS f, NULL::BIGINT AS r FROM geo UNION ALL SELECT cep, state, city, neighborhood, street, service, location_type, longitude, latitude, raw_data_json, 1, fetched_at, response_id FROM answered UNION ALL SELECT cep, state, city, neighborhood, street, service, location_type, longitude, latitude, raw_data_json, 1, fetched_at, response_id FROM filler),
lookup AS (SELECT cep, state, city, neighborhood, street, service, location_type, longitude, latitude, raw_data_json FROM (SELECT *, row_number() OVER (PARTITION BY cep ORDER BY prio DESC, f DESC NULLS LAST, r DESC NULLS LAST) AS rn FROM allrows) WHERE rn = 1),
active AS (SELECT DISTINCT anonymized_listing_id FROM listing_versions WHERE status = 'ACTIVE'),
ev AS (SELECT *, NULLIF(trim(anonymized_user_id, ' '), '') AS u, NULLIF(trim(anonymized_anonymous_id, ' '), '') AS a, NULLIF(trim(anonymized_listing_id, ' '), '') AS l, (CASE WHEN regexp_matches(trim(collector_timestamp, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(collector_timestamp, ' '), '[0-9]') AND TRY_CAST(regexp_extract(trim(collector_timestamp, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(collector_timestamp, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(TRY_CAST(regexp_extract(trim(collector_timestamp, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(collector_timestamp, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT)) END) AS event_ts FROM interactions WHERE anonymized_listing_id IN (SELECT anonymized_listing_id FROM active)),
pairs AS (SELECT a, u, count(*) AS n, min(event_ts) AS first_ts FROM ev GROUP BY a, u),
prof AS (SELECT a, CAST(count(u) AS INTEGER) AS n_users, min(u) AS min_user, first(u ORDER BY n DESC, u) FILTER (WHERE u IS NOT NULL) AS top_user, first(u ORDER BY first_ts NULLS LAST, u) FILTER (WHERE u IS NOT NULL) AS fill_user FROM pairs GROUP BY a),
uni AS (SELECT ev.*, COALESCE(ev.u, CASE WHEN ev.a IS NOT NULL AND p.n_users BETWEEN 1 AND 7 THEN p.min_user END, p.fill_user, ev.a) AS unified FROM ev LEFT JOIN prof p ON ev.a IS NOT DISTINCT FROM p.a),
proc AS (SELECT l.anonymized_listing_id, g.city FROM latest l LEFT JOIN lookup g ON regexp_replace(l.zip_code, '[^0-9]', '', 'g') = g.cep AND g.cep <> '' WHERE l.state IS NOT NULL AND l.city IS NOT NULL AND l.neighborhood IS NOT NULL)
SELECT CAST(uni.dt AS DATE) AS dt, proc.city, count(*) AS events, count(DISTINCT uni.l) AS listings FROM uni JOIN proc ON uni.l = proc.anonymized_listing_id WHERE uni.unified IS NOT NULL AND uni.anonymized_session_id IS NOT NULL GROUP BY 1, 2
