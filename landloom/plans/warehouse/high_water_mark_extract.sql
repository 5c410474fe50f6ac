WITH marked AS (
    SELECT *, max(update_timestamp) OVER (
               ORDER BY extracted_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) AS mark
    FROM (SELECT DISTINCT * FROM tenure_changes)
),
judged AS (
    SELECT *, mark IS NOT NULL AND (update_timestamp IS NULL OR update_timestamp <= mark) AS missed FROM marked
)
SELECT extracted_at, mark, count(*) FILTER (NOT missed) AS taken_rows, count(*) FILTER (missed) AS missed_rows,
       max(epoch_us(mark) - epoch_us(update_timestamp)) FILTER (missed) // 1000000 AS lookback_seconds
FROM judged
GROUP BY extracted_at, mark
