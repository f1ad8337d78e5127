-- Expected result of the distinct_keys job, in DuckDB SQL over the stored tables.
SELECT DISTINCT 'listing' AS kind, anonymized_listing_id AS value FROM listing_versions WHERE status = 'ACTIVE'
UNION ALL SELECT DISTINCT 'user', NULLIF(trim(anonymized_user_id, ' '), '') FROM interactions
UNION ALL SELECT DISTINCT 'session', anonymized_session_id FROM interactions
UNION ALL SELECT DISTINCT 'cep', regexp_replace(zip_code, '[^0-9]', '', 'g') FROM listing_versions WHERE regexp_replace(zip_code, '[^0-9]', '', 'g') <> ''
