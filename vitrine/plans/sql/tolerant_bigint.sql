-- Expected result of the tolerant_bigint job, in DuckDB SQL over the stored tables.
SELECT anonymized_session_id, collector_timestamp, (CASE WHEN regexp_matches((CASE WHEN regexp_replace(CAST(collector_timestamp AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(collector_timestamp AS VARCHAR), '\s', '', 'g'), ',', '.') END), '^[+-]?[0-9]+$') THEN TRY_CAST((CASE WHEN regexp_replace(CAST(collector_timestamp AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(collector_timestamp AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS BIGINT) END) AS collector_ms FROM interactions
