SELECT hva_skey, * EXCLUDE (hva_skey)
FROM tenure_changes
QUALIFY row_number() OVER (PARTITION BY hva_skey ORDER BY update_timestamp DESC NULLS LAST, change_id DESC) = 1
