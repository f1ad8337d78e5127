-- Expected result of the number_text_clean job, in DuckDB SQL over the stored tables.
SELECT anonymized_listing_id, price, (CASE WHEN regexp_replace(CAST(price AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(price AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS price_clean, usable_areas, (CASE WHEN regexp_replace(CAST(usable_areas AS VARCHAR), '\s', '', 'g') <> '' THEN replace(regexp_replace(CAST(usable_areas AS VARCHAR), '\s', '', 'g'), ',', '.') END) AS usable_areas_clean FROM listing_versions
