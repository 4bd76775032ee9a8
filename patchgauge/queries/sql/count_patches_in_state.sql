-- Each row's open patches, by list.
SELECT row_id,
       count(*) FILTER (list_column = 'installed_pending_reboot') AS pending_patches,
       count(*) FILTER (list_column = 'failed_patch') AS failed_patches,
       count(*) FILTER (list_column = 'missing_patch') AS missing_patches
FROM server_inventory LEFT JOIN ({{open_patches}}) USING (row_id)
GROUP BY row_id
