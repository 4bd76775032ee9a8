-- The open patches that have an id, on rows of the Saturday groups.
SELECT row_id, snapshot_date, account_id, resource_id, list_column, kb_id
FROM server_inventory JOIN ({{open_patches}}) USING (row_id)
WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot') AND kb_id IS NOT NULL
