WITH logged AS (
    SELECT application_name, table_name, batch_run_date, bool_or(status = 'success') AS good
    FROM replication_audit
    WHERE process = 'replication' AND batch_run_date <= DATE '2024-12-31'
    GROUP BY ALL
),
successes AS (
    SELECT application_name, table_name, max(batch_run_date) AS last_success_date FROM logged WHERE good GROUP BY ALL
)
SELECT application_name, table_name, max(batch_run_date) AS last_run_date, last_success_date,
       CAST(DATE '2024-12-31' - last_success_date AS INTEGER) AS days_stale,
       count(*) AS run_days,
       count(*) FILTER (NOT good) AS bad_days,
       count(*) FILTER (NOT good AND (batch_run_date > last_success_date) IS NOT FALSE) AS bad_days_since_success
FROM logged
LEFT JOIN successes USING (application_name, table_name)
GROUP BY application_name, table_name, last_success_date
