-- Expected result of the sessions_per_user job, in DuckDB SQL over the stored tables.
SELECT NULLIF(trim(anonymized_user_id, ' '), '') AS user_id, count(DISTINCT anonymized_session_id) AS sessions, count(*) AS events, min(dt) AS first_dt, max(dt) AS last_dt FROM interactions WHERE NULLIF(trim(anonymized_user_id, ' '), '') IS NOT NULL GROUP BY 1
