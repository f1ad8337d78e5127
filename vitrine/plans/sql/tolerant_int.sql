-- Expected result of the tolerant_int job, in DuckDB SQL over the stored tables.
SELECT anonymized_listing_id, (CASE WHEN NOT regexp_matches((CASE WHEN regexp_replace(CAST(bedrooms AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(bedrooms AS VARCHAR), '\s', '', 'g'), ',', '.') END), '^[+-]?[0-9]*\.?[0-9]+$') THEN NULL WHEN round(TRY_CAST((CASE WHEN regexp_replace(CAST(bedrooms AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(bedrooms AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) > 2147483647 THEN 2147483647 WHEN round(TRY_CAST((CASE WHEN regexp_replace(CAST(bedrooms AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(bedrooms AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) < -2147483648 THEN -2147483648 ELSE CAST(round(TRY_CAST((CASE WHEN regexp_replace(CAST(bedrooms AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(bedrooms AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) AS INTEGER) END) AS bedrooms, (CASE WHEN NOT regexp_matches((CASE WHEN regexp_replace(CAST(bathrooms AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(bathrooms AS VARCHAR), '\s', '', 'g'), ',', '.') END), '^[+-]?[0-9]*\.?[0-9]+$') THEN NULL WHEN round(TRY_CAST((CASE WHEN regexp_replace(CAST(bathrooms AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(bathrooms AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) > 2147483647 THEN 2147483647 WHEN round(TRY_CAST((CASE WHEN regexp_replace(CAST(bathrooms AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(bathrooms AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) < -2147483648 THEN -2147483648 ELSE CAST(round(TRY_CAST((CASE WHEN regexp_replace(CAST(bathrooms AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(bathrooms AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) AS INTEGER) END) AS bathrooms, (CASE WHEN NOT regexp_matches((CASE WHEN regexp_replace(CAST(suites AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(suites AS VARCHAR), '\s', '', 'g'), ',', '.') END), '^[+-]?[0-9]*\.?[0-9]+$') THEN NULL WHEN round(TRY_CAST((CASE WHEN regexp_replace(CAST(suites AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(suites AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) > 2147483647 THEN 2147483647 WHEN round(TRY_CAST((CASE WHEN regexp_replace(CAST(suites AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(suites AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) < -2147483648 THEN -2147483648 ELSE CAST(round(TRY_CAST((CASE WHEN regexp_replace(CAST(suites AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(suites AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) AS INTEGER) END) AS suites, (CASE WHEN NOT regexp_matches((CASE WHEN regexp_replace(CAST(parking_spaces AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(parking_spaces AS VARCHAR), '\s', '', 'g'), ',', '.') END), '^[+-]?[0-9]*\.?[0-9]+$') THEN NULL WHEN round(TRY_CAST((CASE WHEN regexp_replace(CAST(parking_spaces AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(parking_spaces AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) > 2147483647 THEN 2147483647 WHEN round(TRY_CAST((CASE WHEN regexp_replace(CAST(parking_spaces AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(parking_spaces AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) < -2147483648 THEN -2147483648 ELSE CAST(round(TRY_CAST((CASE WHEN regexp_replace(CAST(parking_spaces AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(parking_spaces AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS DOUBLE)) AS INTEGER) END) AS parking_spaces FROM listing_versions
