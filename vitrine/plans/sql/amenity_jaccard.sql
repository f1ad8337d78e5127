-- Expected result of the amenity_jaccard job, in DuckDB SQL over the stored tables.
WITH act AS (SELECT DISTINCT * FROM listing_versions WHERE status = 'ACTIVE'),
ranked AS (SELECT *, rank() OVER (PARTITION BY anonymized_listing_id ORDER BY (CASE WHEN regexp_matches(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 2) || regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 3) || CASE WHEN regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) IN ('', 'Z', ' UTC') THEN '+00:00' ELSE regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$', 4) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) DESC NULLS LAST) AS rk FROM act),
top AS (SELECT * EXCLUDE (rk), count(*) OVER (PARTITION BY anonymized_listing_id) AS n_top FROM ranked WHERE rk = 1),
feat AS (SELECT anonymized_listing_id, COALESCE(CASE WHEN isnan(CAST((CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END) AS DOUBLE)) THEN 0.0 ELSE CAST((CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END) AS DOUBLE) END, 0.0) AS price, COALESCE(CASE WHEN isnan(CAST((CASE WHEN regexp_matches(regexp_replace(usable_areas, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(usable_areas, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(usable_areas, '[^0-9.]', '', 'g') AS DOUBLE) END) AS DOUBLE)) THEN 0.0 ELSE CAST((CASE WHEN regexp_matches(regexp_replace(usable_areas, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(usable_areas, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(usable_areas, '[^0-9.]', '', 'g') AS DOUBLE) END) AS DOUBLE) END, 0.0) AS usable_areas, COALESCE(CASE WHEN isnan(CAST((CASE WHEN regexp_matches(regexp_replace(total_areas, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(total_areas, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(total_areas, '[^0-9.]', '', 'g') AS DOUBLE) END) AS DOUBLE)) THEN 0.0 ELSE CAST((CASE WHEN regexp_matches(regexp_replace(total_areas, '[^0-9.]', '', 'g'), '^[0-9]*\.?[0-9]*$') AND regexp_matches(regexp_replace(total_areas, '[^0-9.]', '', 'g'), '[0-9]') THEN TRY_CAST(regexp_replace(total_areas, '[^0-9.]', '', 'g') AS DOUBLE) END) AS DOUBLE) END, 0.0) AS total_areas, COALESCE(CASE WHEN isnan(CAST((CASE WHEN regexp_matches(trim(bedrooms, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(bedrooms, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(bedrooms, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(bedrooms, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS DOUBLE)) THEN 0.0 ELSE CAST((CASE WHEN regexp_matches(trim(bedrooms, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(bedrooms, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(bedrooms, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(bedrooms, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS DOUBLE) END, 0.0) AS bedrooms, COALESCE(CASE WHEN isnan(CAST((CASE WHEN regexp_matches(trim(bathrooms, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(bathrooms, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(bathrooms, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(bathrooms, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS DOUBLE)) THEN 0.0 ELSE CAST((CASE WHEN regexp_matches(trim(bathrooms, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(bathrooms, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(bathrooms, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(bathrooms, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS DOUBLE) END, 0.0) AS bathrooms, COALESCE(CASE WHEN isnan(CAST((CASE WHEN regexp_matches(trim(suites, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(suites, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(suites, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(suites, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS DOUBLE)) THEN 0.0 ELSE CAST((CASE WHEN regexp_matches(trim(suites, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(suites, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(suites, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(suites, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS DOUBLE) END, 0.0) AS suites, COALESCE(CASE WHEN isnan(CAST((CASE WHEN regexp_matches(trim(parking_spaces, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(parking_spaces, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(parking_spaces, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(parking_spaces, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS DOUBLE)) THEN 0.0 ELSE CAST((CASE WHEN regexp_matches(trim(parking_spaces, ' '), '^[+-]?[0-9]*(\.[0-9]*)?$') AND regexp_matches(trim(parking_spaces, ' '), '[0-9.]') THEN TRY_CAST(regexp_extract(trim(parking_spaces, ' '), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(parking_spaces, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS DOUBLE) END, 0.0) AS parking_spaces, city, neighborhood, unit_type, (CASE WHEN regexp_matches(trim(amenities, ' '), '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*\s*,?\s*)?\]$') THEN list_sort(list_distinct(list_transform(regexp_extract_all(trim(amenities, ' '), '''[^'']*''|"[^"]*"'), lambda q: substring(q, 2, length(q) - 2)))) ELSE CAST([] AS VARCHAR[]) END) AS amenity_set FROM (SELECT * EXCLUDE (n_top) FROM top WHERE n_top = 1)),
rng AS (SELECT max(price) - min(price) AS price_r, max(usable_areas) - min(usable_areas) AS usable_areas_r, max(total_areas) - min(total_areas) AS total_areas_r, max(bedrooms) - min(bedrooms) AS bedrooms_r, max(bathrooms) - min(bathrooms) AS bathrooms_r, max(suites) - min(suites) AS suites_r, max(parking_spaces) - min(parking_spaces) AS parking_spaces_r FROM feat),
cp AS (SELECT list_id, CAST(pos - 1 AS INTEGER) AS position, base_listing_id AS base_id, candidate_ids[pos] AS rec_id FROM candidate_lists, range(1, len(candidate_ids) + 1) t(pos) WHERE candidate_ids IS NOT NULL),
sc AS (SELECT cp.*, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN rng.price_r = 0 THEN 1.0 ELSE 1 - abs(b.price - r.price) / rng.price_r END END AS s_price, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN rng.usable_areas_r = 0 THEN 1.0 ELSE 1 - abs(b.usable_areas - r.usable_areas) / rng.usable_areas_r END END AS s_usable_areas, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN rng.total_areas_r = 0 THEN 1.0 ELSE 1 - abs(b.total_areas - r.total_areas) / rng.total_areas_r END END AS s_total_areas, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN rng.bedrooms_r = 0 THEN 1.0 ELSE 1 - abs(b.bedrooms - r.bedrooms) / rng.bedrooms_r END END AS s_bedrooms, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN rng.bathrooms_r = 0 THEN 1.0 ELSE 1 - abs(b.bathrooms - r.bathrooms) / rng.bathrooms_r END END AS s_bathrooms, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN rng.suites_r = 0 THEN 1.0 ELSE 1 - abs(b.suites - r.suites) / rng.suites_r END END AS s_suites, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN rng.parking_spaces_r = 0 THEN 1.0 ELSE 1 - abs(b.parking_spaces - r.parking_spaces) / rng.parking_spaces_r END END AS s_parking_spaces, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN b.city = r.city THEN 1.0 ELSE 0.0 END END AS s_city, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN b.neighborhood = r.neighborhood THEN 1.0 ELSE 0.0 END END AS s_neighborhood, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN b.unit_type = r.unit_type THEN 1.0 ELSE 0.0 END END AS s_unit_type, CASE WHEN b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL THEN CASE WHEN len(list_distinct(list_concat(b.amenity_set, r.amenity_set))) = 0 THEN 1.0 ELSE len(list_intersect(b.amenity_set, r.amenity_set)) / len(list_distinct(list_concat(b.amenity_set, r.amenity_set))) END END AS s_amenities, (b.anonymized_listing_id IS NOT NULL AND r.anonymized_listing_id IS NOT NULL) AS has FROM cp JOIN feat b ON cp.base_id = b.anonymized_listing_id JOIN feat r ON cp.rec_id = r.anonymized_listing_id CROSS JOIN rng)
SELECT list_id, position, s_amenities AS similarity FROM sc
