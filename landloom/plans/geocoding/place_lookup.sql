WITH names AS (
    SELECT geographical_name, count(*) AS place_count, avg(latitude) AS average_lat,
           avg(longitude) AS average_lon, min(src_ord) AS first_src_ord
    FROM place_names
    GROUP BY geographical_name
)
SELECT names.*, place.latitude AS first_lat, place.longitude AS first_lon
FROM names
JOIN place_names AS place ON place.src_ord = names.first_src_ord
