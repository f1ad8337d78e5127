-- Expected result of the late_arrival_report job, in DuckDB SQL over the stored tables.
SELECT dt, count(*) AS events, count(ed) AS timed, count(*) FILTER (WHERE date_diff('day', ed, ad) = 1) AS late_1d, count(*) FILTER (WHERE date_diff('day', ed, ad) = 2) AS late_2d, count(*) FILTER (WHERE date_diff('day', ed, ad) >= 3) AS late_3d_plus FROM (SELECT dt, (CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END) AS ad, CAST((CASE WHEN regexp_matches(trim(collector_timestamp, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(collector_timestamp, ' '), '[0-9]') AND TRY_CAST(regexp_extract(trim(collector_timestamp, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(collector_timestamp, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(TRY_CAST(regexp_extract(trim(collector_timestamp, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(collector_timestamp, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT)) END) AS DATE) AS ed FROM interactions) GROUP BY dt
