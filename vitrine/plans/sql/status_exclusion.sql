-- Expected result of the status_exclusion job, in DuckDB SQL over the stored tables.
SELECT * FROM listing_versions WHERE status IS NOT NULL AND status NOT IN ('DRAFT', 'BLOCKED')
