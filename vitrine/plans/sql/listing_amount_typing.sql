-- Expected result of the listing_amount_typing job, in DuckDB SQL over the stored tables.
SELECT anonymized_listing_id, updated_at, (CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END) AS price, (CASE WHEN regexp_matches(regexp_replace(usable_areas, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(usable_areas, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(usable_areas, '[^0-9.]', '', 'g') AS DOUBLE) END) AS usable_areas, (CASE WHEN regexp_matches(regexp_replace(total_areas, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(total_areas, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(total_areas, '[^0-9.]', '', 'g') AS DOUBLE) END) AS total_areas, (CASE WHEN regexp_matches(regexp_replace(ceiling_height, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(ceiling_height, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(ceiling_height, '[^0-9.]', '', 'g') AS DOUBLE) END) AS ceiling_height FROM listing_versions
