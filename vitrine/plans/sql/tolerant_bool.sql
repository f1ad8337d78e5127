-- Expected result of the tolerant_bool job, in DuckDB SQL over the stored tables.
SELECT anonymized_session_id, is_bot, CASE WHEN lower(trim(is_bot, ' ')) IN ('true', '1') THEN true WHEN lower(trim(is_bot, ' ')) IN ('false', '0') THEN false END AS is_bot_flag FROM interactions
