-- Expected result of the listing_lookup_by_id job, in DuckDB SQL over the stored tables.
WITH top AS (SELECT anonymized_listing_id FROM listing_versions GROUP BY 1 ORDER BY count(*) DESC, anonymized_listing_id LIMIT 1)
SELECT * FROM listing_versions WHERE anonymized_listing_id = (SELECT anonymized_listing_id FROM top)
