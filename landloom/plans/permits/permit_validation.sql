SELECT permit_id, source_system_acronym, received_date, broken = '' AS is_valid, nullif(broken, '') AS reasons
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN coalesce(replace(permit_id, ' ', ''), '') = '' THEN 'no_id' END,
        CASE WHEN app_decision_date < received_date THEN 'decided_before_received' END,
        CASE WHEN current_expiry_date_calc < issue_date THEN 'expires_before_issued' END,
        CASE WHEN harvest_area < 0 THEN 'negative_area' END,
        CASE WHEN octet_length(road_section_guid) != 16 THEN 'bad_guid' END) AS broken
    FROM permits
)
