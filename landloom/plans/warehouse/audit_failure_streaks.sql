WITH logged AS (
    SELECT application_name, table_name, batch_run_date, bool_or(status = 'success') AS good
    FROM replication_audit
    WHERE process = 'replication'
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (good) OVER in_order AS streak, lead(batch_run_date) OVER in_order AS next_date
    FROM logged
    WINDOW in_order AS (PARTITION BY application_name, table_name ORDER BY batch_run_date)
)
SELECT application_name, table_name, min(batch_run_date) AS first_date, max(batch_run_date) AS last_date,
       count(*) AS bad_days, arg_max_null(next_date, batch_run_date) AS recovered_date
FROM numbered
WHERE NOT good
GROUP BY application_name, table_name, streak
