-- Expected result of the located_versions job, in DuckDB SQL over the stored tables.
SELECT * FROM listing_versions WHERE state IS NOT NULL AND city IS NOT NULL AND neighborhood IS NOT NULL
