SELECT *
FROM authorizations AS record
WHERE NOT EXISTS (
    SELECT 1
    FROM authorizations AS sibling
    JOIN place_names AS place ON place.geographical_name = sibling.project_location
    WHERE sibling.authorization_id IS NOT DISTINCT FROM record.authorization_id
      AND place.latitude IS NOT NULL
      AND place.src_ord IN (SELECT min(src_ord) FROM place_names GROUP BY geographical_name)
)
