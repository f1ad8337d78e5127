-- Expected result of the date_range_events job, in DuckDB SQL over the stored tables.
SELECT * FROM interactions WHERE (CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END) BETWEEN DATE '2024-02-01' AND DATE '2024-03-01'
