-- Expected result of the postal_lookup_upsert job, in DuckDB SQL over the stored tables.
WITH geo AS (SELECT COALESCE(cep, '') AS cep, COALESCE(state, '') AS state, COALESCE(city, '') AS city, COALESCE(neighborhood, '') AS neighborhood, COALESCE(street, '') AS street, COALESCE(service, '') AS service, COALESCE(location_type, '') AS location_type, COALESCE(longitude, '') AS longitude, COALESCE(latitude, '') AS latitude, COALESCE(raw_data_json, '') AS raw_data_json FROM geo_cache),
lr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cep_requested ORDER BY fetched_at DESC, response_id DESC) AS rn FROM geocode_responses) WHERE rn = 1),
newrows AS (SELECT response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.cep') ELSE cep_requested END AS cep, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.state') ELSE '' END AS state, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.city') ELSE '' END AS city, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.neighborhood') ELSE '' END AS neighborhood, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.street') ELSE '' END AS street, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.service') ELSE '' END AS service, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.location.type') ELSE '' END AS location_type, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN NULLIF(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.location.coordinates.longitude'), '') ELSE '' END AS longitude, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN NULLIF(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.location.coordinates.latitude'), '') ELSE '' END AS latitude, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN body ELSE '' END AS raw_data_json FROM lr)
, allrows AS (SELECT *, 0 AS prio, NULL::TIMESTAMPTZ AS f, NULL::BIGINT AS r FROM geo UNION ALL SELECT cep, state, city, neighborhood, street, service, location_type, longitude, latitude, raw_data_json, 1, fetched_at, response_id FROM newrows)
SELECT cep, state, city, neighborhood, street, service, location_type, longitude, latitude, raw_data_json FROM (SELECT *, row_number() OVER (PARTITION BY cep ORDER BY prio DESC, f DESC NULLS LAST, r DESC NULLS LAST) AS rn FROM allrows) WHERE rn = 1 ORDER BY cep
