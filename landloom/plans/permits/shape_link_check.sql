WITH wanted AS (
    SELECT 'harvest' AS link, CAST(hva_skey AS VARCHAR) AS link_key, count(*) AS n FROM permits GROUP BY ALL
    UNION ALL
    SELECT 'road', lower(hex(road_section_guid)), count(*) FROM permits GROUP BY ALL
),
offered AS (
    SELECT 'harvest' AS link, CAST(hva_skey AS VARCHAR) AS link_key, count(*) AS n FROM harvest_shapes GROUP BY ALL
    UNION ALL
    SELECT 'road', lower(road_section_guid), count(*) FROM road_shapes GROUP BY ALL
)
SELECT link, link_key, coalesce(wanted.n, 0) AS permit_rows, coalesce(offered.n, 0) AS shape_rows,
       CASE WHEN shape_rows = 0 THEN 'no_shape' WHEN permit_rows = 0 THEN 'no_permit'
            WHEN shape_rows > 1 THEN 'multiplies' END AS problem,
       CASE WHEN problem = 'multiplies' THEN permit_rows * (shape_rows - 1) ELSE 0 END AS added_rows
FROM wanted
FULL JOIN offered USING (link, link_key)
WHERE link_key IS NOT NULL AND problem IS NOT NULL
