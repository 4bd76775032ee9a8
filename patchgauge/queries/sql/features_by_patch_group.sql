-- The features per snapshot, patch group and account.
SELECT snapshot_date, patch_group, account_id, {{feature_columns}}
FROM ({{measured_rows}})
WHERE patch_group IS NOT NULL AND account_id IS NOT NULL
GROUP BY snapshot_date, patch_group, account_id
