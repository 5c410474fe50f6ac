SELECT project_id,
       first(project_name ORDER BY update_date DESC NULLS LAST, project_name)
           FILTER (project_name IS NOT NULL) AS project_name,
       count(DISTINCT permit_id) AS permit_count,
       coalesce(string_agg(DISTINCT source_system_acronym, ',' ORDER BY source_system_acronym), '') AS systems,
       count(DISTINCT permit_id) FILTER (app_decision_date IS NULL) AS undecided_permits,
       min(received_date) AS first_received,
       max(app_decision_date) AS last_decided
FROM permits
WHERE project_id IS NOT NULL
GROUP BY project_id
