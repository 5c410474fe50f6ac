WITH logged AS (
    SELECT * FROM replication_audit WHERE process = 'replication' AND batch_run_date <= DATE '2024-12-31'
),
active AS (
    SELECT application_name, source_table_name AS table_name,
           coalesce(min(batch_run_date), DATE '2024-12-31') AS first_date
    FROM replication_control
    LEFT JOIN logged USING (application_name)
    WHERE active_ind = 'Y' AND application_name IS NOT NULL AND source_table_name IS NOT NULL
    GROUP BY application_name, source_table_name
),
missing AS (
    SELECT application_name, table_name,
           CAST(unnest(range(first_date, DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM active
    EXCEPT
    SELECT application_name, table_name, batch_run_date FROM logged
)
SELECT *, EXISTS (
    SELECT 1 FROM logged WHERE logged.application_name = missing.application_name AND batch_run_date = missing_date
) AS application_ran
FROM missing
