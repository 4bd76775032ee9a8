-- Each account's five servers with the most open patches.
WITH newest AS (
    SELECT snapshot_date, account_id, resource_id, pending_patches + failed_patches + missing_patches AS open_patches
    FROM ({{measured_rows}})
    WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot') AND account_id IS NOT NULL AND resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, account_id, resource_id ORDER BY loaded_at DESC, row_id DESC) = 1
)
SELECT snapshot_date, account_id,
       (row_number() OVER (PARTITION BY snapshot_date, account_id ORDER BY open_patches DESC, resource_id))::INT AS place,
       resource_id, open_patches
FROM newest
WHERE open_patches > 0
QUALIFY place <= 5
