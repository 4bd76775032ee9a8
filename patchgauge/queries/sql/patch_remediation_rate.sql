-- The share of open patches that are gone a week later.
WITH newest AS (
    SELECT row_id, snapshot_date, resource_id, patch_group
    FROM server_inventory
    WHERE resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, resource_id ORDER BY loaded_at DESC, row_id DESC) = 1
), usable AS (
    FROM newest ANTI JOIN ({{quarantine_patch_cells}}) USING (row_id)
), open_ids AS (
    SELECT DISTINCT row_id, kb_id FROM ({{open_patches}}) WHERE kb_id IS NOT NULL
)
SELECT earlier.snapshot_date, earlier.patch_group, count(*) AS open_patches,
       count(*) - count(still_open.kb_id) AS resolved_patches, resolved_patches / open_patches AS resolved_share
FROM usable AS earlier
JOIN usable AS later ON later.resource_id = earlier.resource_id AND later.snapshot_date = earlier.snapshot_date + 7
JOIN open_ids AS was_open ON was_open.row_id = earlier.row_id
LEFT JOIN open_ids AS still_open ON still_open.row_id = later.row_id AND still_open.kb_id = was_open.kb_id
WHERE earlier.patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot')
GROUP BY earlier.snapshot_date, earlier.patch_group
