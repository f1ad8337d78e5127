-- Expected result of the geo_enriched_versions job, in DuckDB SQL over the stored tables.
WITH geo AS (SELECT COALESCE(cep, '') AS cep, COALESCE(state, '') AS state, COALESCE(city, '') AS city, COALESCE(neighborhood, '') AS neighborhood, COALESCE(street, '') AS street, COALESCE(service, '') AS service, COALESCE(location_type, '') AS location_type, COALESCE(longitude, '') AS longitude, COALESCE(latitude, '') AS latitude, COALESCE(raw_data_json, '') AS raw_data_json FROM geo_cache)
SELECT v.anonymized_listing_id, v.updated_at, regexp_replace(v.zip_code, '[^0-9]', '', 'g') AS cep, g.state, g.city, g.neighborhood, g.street, g.longitude, g.latitude FROM listing_versions v LEFT JOIN geo g ON regexp_replace(v.zip_code, '[^0-9]', '', 'g') = g.cep AND g.cep <> '' WHERE v.state IS NOT NULL AND v.city IS NOT NULL AND v.neighborhood IS NOT NULL
