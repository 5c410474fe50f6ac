SELECT record.*, place.geographical_name AS place_name, place.latitude, place.longitude, 'exact' AS match_type
FROM authorizations AS record
JOIN place_names AS place ON place.geographical_name = record.project_location
WHERE place.latitude IS NOT NULL
  AND place.src_ord IN (SELECT min(src_ord) FROM place_names GROUP BY geographical_name)
