WITH applications AS (
    SELECT DISTINCT permit_id, business_area, received_date, app_decision_date
    FROM permits
    WHERE received_date IS NOT NULL AND (app_decision_date IS NULL OR app_decision_date >= received_date)
),
by_month AS (
    SELECT *, CAST(unnest(range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM applications
),
judged AS (
    SELECT *, received_date <= last_day(month_start)
              AND (app_decision_date IS NULL OR app_decision_date > last_day(month_start)) AS waiting
    FROM by_month
)
SELECT business_area, month_start,
       count(*) FILTER (date_trunc('month', received_date) = month_start) AS received,
       count(*) FILTER (date_trunc('month', app_decision_date) = month_start) AS decided,
       count(*) FILTER (waiting) AS backlog,
       avg(last_day(month_start) - received_date) FILTER (waiting) AS mean_age_days
FROM judged
GROUP BY business_area, month_start
