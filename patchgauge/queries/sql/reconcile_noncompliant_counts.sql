-- The rows whose reported number of open patches is not the listed one.
SELECT row_id, snapshot_date, account_id, resource_id, reported, pending_patches + failed_patches + missing_patches AS listed
FROM ({{measured_rows}}) ANTI JOIN ({{quarantine_patch_cells}}) USING (row_id)
WHERE reported <> listed
