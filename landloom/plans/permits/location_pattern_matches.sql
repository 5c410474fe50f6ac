WITH names AS (
    SELECT geographical_name, avg(latitude) AS average_lat, avg(longitude) AS average_lon,
           lower(geographical_name)
               || repeat('\', (length(geographical_name) - length(rtrim(geographical_name, '\'))) % 2) AS pattern
    FROM place_names
    GROUP BY geographical_name
),
locations AS (
    SELECT location, lower(location) AS lowered, count(*) AS permit_rows FROM permits GROUP BY location
)
SELECT location, geographical_name, permit_rows, average_lat, average_lon
FROM locations
JOIN names ON lowered LIKE pattern ESCAPE '\'
