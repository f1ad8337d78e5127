-- Expected result of the numeric_feature_fill job, in DuckDB SQL over the stored tables.
SELECT anonymized_listing_id, COALESCE(CASE WHEN regexp_matches(regexp_replace(CAST(price AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(price AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS price, COALESCE(CASE WHEN regexp_matches(regexp_replace(CAST(usable_areas AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(usable_areas AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS usable_areas, COALESCE(CASE WHEN regexp_matches(regexp_replace(CAST(total_areas AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(total_areas AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS total_areas, COALESCE(CASE WHEN regexp_matches(regexp_replace(CAST(bedrooms AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(bedrooms AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS bedrooms, COALESCE(CASE WHEN regexp_matches(regexp_replace(CAST(bathrooms AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(bathrooms AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS bathrooms, COALESCE(CASE WHEN regexp_matches(regexp_replace(CAST(suites AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(suites AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS suites, COALESCE(CASE WHEN regexp_matches(regexp_replace(CAST(parking_spaces AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(parking_spaces AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS parking_spaces FROM listing_versions
