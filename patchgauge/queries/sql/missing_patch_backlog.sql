-- The patches that each server's last row lacks.
WITH lacking AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY resource_id, kb_id) AS first_date
    FROM ({{saturday_open_patches}})
    WHERE list_column = 'missing_patch'
), last_rows AS (
    SELECT row_id
    FROM server_inventory
    WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot') AND resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY snapshot_date DESC, loaded_at DESC, row_id DESC) = 1
)
SELECT DISTINCT resource_id, kb_id, account_id, first_date, snapshot_date AS last_date,
       (snapshot_date - first_date)::INT AS days_open
FROM lacking JOIN last_rows USING (row_id)
