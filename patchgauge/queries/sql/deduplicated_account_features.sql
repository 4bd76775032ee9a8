-- The features from each server's newest row.
WITH newest AS (
    SELECT *
    FROM ({{measured_rows}})
    WHERE account_id IS NOT NULL AND resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, account_id, resource_id ORDER BY loaded_at DESC, row_id DESC) = 1
)
SELECT snapshot_date, account_id, {{feature_columns}}
FROM newest
WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot')
GROUP BY snapshot_date, account_id
