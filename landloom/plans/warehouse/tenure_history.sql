WITH edits AS (
    SELECT *, (harvest_auth_status, harvest_area, location, expiry_date) AS state
    FROM tenure_changes
    WHERE update_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hva_skey, update_timestamp ORDER BY change_id DESC) = 1
),
openings AS (
    SELECT * FROM edits QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY hva_skey ORDER BY update_timestamp)
)
SELECT hva_skey, CAST(row_number() OVER in_time AS INTEGER) AS version,
       harvest_auth_status, harvest_area, location, expiry_date,
       update_timestamp AS valid_from, lead(update_timestamp) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY hva_skey ORDER BY update_timestamp)
