-- The features per snapshot and account.
SELECT snapshot_date, account_id, {{feature_columns}}
FROM ({{measured_rows}})
WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot') AND account_id IS NOT NULL
GROUP BY snapshot_date, account_id
