-- Expected result of the event_time job, in DuckDB SQL over the stored tables.
SELECT anonymized_session_id, collector_timestamp, dt, (CASE WHEN regexp_matches(trim(collector_timestamp, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(collector_timestamp, ' '), '[0-9]') AND TRY_CAST(regexp_extract(trim(collector_timestamp, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(collector_timestamp, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(TRY_CAST(regexp_extract(trim(collector_timestamp, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(collector_timestamp, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT)) END) AS event_ts FROM interactions
