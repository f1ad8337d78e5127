-- Expected result of the listing_count_typing job, in DuckDB SQL over the stored tables.
SELECT anonymized_listing_id, updated_at, (CASE WHEN regexp_matches(trim(bathrooms, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(bathrooms, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(bathrooms, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(bathrooms, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS bathrooms, (CASE WHEN regexp_matches(trim(bedrooms, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(bedrooms, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(bedrooms, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(bedrooms, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS bedrooms, (CASE WHEN regexp_matches(trim(suites, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(suites, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(suites, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(suites, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS suites, (CASE WHEN regexp_matches(trim(parking_spaces, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(parking_spaces, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(parking_spaces, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(parking_spaces, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS parking_spaces, (CASE WHEN regexp_matches(trim(floors, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(floors, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(floors, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(floors, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS floors FROM listing_versions
