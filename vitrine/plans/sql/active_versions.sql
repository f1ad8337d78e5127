-- Expected result of the active_versions job, in DuckDB SQL over the stored tables.
SELECT * FROM listing_versions WHERE status = 'ACTIVE'
