WITH applications AS (
    SELECT DISTINCT permit_id, authorization_type, received_date, app_decision_date,
           CAST(app_decision_date - received_date AS INTEGER) AS duration
    FROM permits
    WHERE app_decision_date >= received_date
)
SELECT authorization_type, CAST(year(app_decision_date) AS INTEGER) AS decision_year,
       count(*) AS application_count, avg(duration) AS mean_days,
       list_sort(list(duration))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_days,
       max(duration) AS max_days
FROM applications
GROUP BY authorization_type, decision_year
