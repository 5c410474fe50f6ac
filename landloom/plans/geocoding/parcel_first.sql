WITH numbers AS (
    SELECT min(src_ord) AS src_ord, count(*) AS row_count, count(DISTINCT shape) AS distinct_shapes
    FROM parcels
    GROUP BY pid
)
SELECT pid, src_ord, shape, row_count, distinct_shapes
FROM numbers
JOIN parcels USING (src_ord)
