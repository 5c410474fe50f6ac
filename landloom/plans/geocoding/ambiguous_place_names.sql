WITH places AS (
    SELECT *, avg(latitude) OVER namesakes AS mean_lat, avg(longitude) OVER namesakes AS mean_lon
    FROM place_names
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW namesakes AS (PARTITION BY geographical_name)
),
pairs AS (
    SELECT geographical_name, a.src_ord, (a.latitude, a.longitude) != (b.latitude, b.longitude) AS differ,
           2 * 6371008.8 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ** 2 + cos(radians(a.latitude))
               * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2)) AS apart,
           2 * 6371008.8 * asin(sqrt(sin(radians(a.latitude - a.mean_lat) / 2) ** 2 + cos(radians(a.latitude))
               * cos(radians(a.mean_lat)) * sin(radians(a.longitude - a.mean_lon) / 2) ** 2)) AS from_mean
    FROM places AS a
    JOIN places AS b USING (geographical_name)
)
SELECT geographical_name, count(DISTINCT src_ord) AS place_count, max(apart) AS spread_m,
       min(from_mean) AS mean_to_nearest_m, arg_min(from_mean, src_ord) AS mean_to_first_m,
       (SELECT count(*) FROM permits WHERE lower(location) = lower(geographical_name)) AS permit_rows
FROM pairs
GROUP BY geographical_name
HAVING bool_or(differ)
