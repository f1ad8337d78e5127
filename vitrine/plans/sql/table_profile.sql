-- Expected result of the table_profile job, in DuckDB SQL over the stored tables.
SELECT count(*) AS rows, count(*) FILTER (WHERE NULLIF(trim(anonymized_user_id, ' '), '') IS NULL) AS null_user_rows, count(DISTINCT NULLIF(trim(anonymized_anonymous_id, ' '), '')) AS visitors, count(DISTINCT NULLIF(trim(anonymized_user_id, ' '), '')) AS users, count(DISTINCT anonymized_session_id) AS sessions, count(DISTINCT NULLIF(trim(anonymized_user_id, ' '), '')) + max(CASE WHEN NULLIF(trim(anonymized_user_id, ' '), '') IS NULL THEN 1 ELSE 0 END) AS user_keys, count(DISTINCT anonymized_session_id) + max(CASE WHEN anonymized_session_id IS NULL THEN 1 ELSE 0 END) AS session_keys FROM interactions
