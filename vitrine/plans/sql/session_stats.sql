-- Expected result of the session_stats job, in DuckDB SQL over the stored tables.
SELECT count(DISTINCT anonymized_session_id) AS sessions, count(DISTINCT NULLIF(trim(anonymized_user_id, ' '), '')) AS users, CASE WHEN count(DISTINCT NULLIF(trim(anonymized_user_id, ' '), '')) = 0 THEN NULL ELSE count(DISTINCT anonymized_session_id) / count(DISTINCT NULLIF(trim(anonymized_user_id, ' '), '')) END AS sessions_per_user FROM interactions
