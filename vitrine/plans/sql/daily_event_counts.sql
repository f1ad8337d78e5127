-- Expected result of the daily_event_counts job, in DuckDB SQL over the stored tables.
SELECT dt, count(*) AS count FROM interactions GROUP BY dt
