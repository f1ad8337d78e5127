-- Expected result of the place_text_normalize job, in DuckDB SQL over the stored tables.
SELECT anonymized_listing_id, regexp_replace(trim(lower(state), ' '), '\s+', ' ', 'g') AS state, regexp_replace(trim(lower(city), ' '), '\s+', ' ', 'g') AS city, regexp_replace(trim(lower(neighborhood), ' '), '\s+', ' ', 'g') AS neighborhood FROM listing_versions
