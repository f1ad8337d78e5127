-- Expected result of the geocode_response_flatten job, in DuckDB SQL over the stored tables.
SELECT response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.cep') ELSE cep_requested END AS cep, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.state') ELSE '' END AS state, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.city') ELSE '' END AS city, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.neighborhood') ELSE '' END AS neighborhood, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.street') ELSE '' END AS street, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.service') ELSE '' END AS service, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.location.type') ELSE '' END AS location_type, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN NULLIF(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.location.coordinates.longitude'), '') ELSE '' END AS longitude, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN NULLIF(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.location.coordinates.latitude'), '') ELSE '' END AS latitude, CASE WHEN (http_status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND regexp_matches(cep_requested, '^[0-9]+$')) THEN body ELSE '' END AS raw_data_json FROM geocode_responses
