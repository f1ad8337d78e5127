-- Expected result of the event_id_trim job, in DuckDB SQL over the stored tables.
SELECT NULLIF(trim(anonymized_listing_id, ' '), '') AS anonymized_listing_id, NULLIF(trim(anonymized_user_id, ' '), '') AS anonymized_user_id, NULLIF(trim(anonymized_anonymous_id, ' '), '') AS anonymized_anonymous_id, anonymized_session_id, collector_timestamp, event_type, usage_types, is_bot, browser_family, event_date, month, dt FROM interactions
