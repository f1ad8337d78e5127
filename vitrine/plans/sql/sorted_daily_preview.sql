-- Expected result of the sorted_daily_preview job, in DuckDB SQL over the stored tables.
SELECT CAST(row_number() OVER (ORDER BY dt) AS INTEGER) AS rank, dt, count FROM (SELECT dt, count(*) AS count FROM interactions GROUP BY dt ORDER BY dt LIMIT 20) ORDER BY dt
