WITH offered AS (
    SELECT 'earlier' AS side, * FROM tenure_changes WHERE extracted_at < TIMESTAMP '2024-07-01'
    UNION ALL
    SELECT 'later', * FROM tenure_changes
),
snapshots AS (
    SELECT *
    FROM offered
    QUALIFY harvest_auth_status IS DISTINCT FROM 'Closed'
        AND 1 = row_number() OVER (PARTITION BY side, hva_skey ORDER BY update_timestamp DESC NULLS LAST, change_id DESC)
)
SELECT hva_skey,
       CASE WHEN a.side IS NULL THEN 'added' WHEN b.side IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       a.change_id AS old_change_id,
       b.change_id AS new_change_id,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',',
           CASE WHEN a.harvest_auth_status IS DISTINCT FROM b.harvest_auth_status THEN 'harvest_auth_status' END,
           CASE WHEN a.harvest_area IS DISTINCT FROM b.harvest_area THEN 'harvest_area' END,
           CASE WHEN a.location IS DISTINCT FROM b.location THEN 'location' END,
           CASE WHEN a.expiry_date IS DISTINCT FROM b.expiry_date THEN 'expiry_date' END) END AS changed_columns
FROM (SELECT * FROM snapshots WHERE side = 'earlier') AS a
FULL JOIN (SELECT * FROM snapshots WHERE side = 'later') AS b USING (hva_skey)
WHERE change_kind != 'changed' OR changed_columns != ''
