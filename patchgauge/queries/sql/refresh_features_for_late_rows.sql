-- The final features of the accounts that have late rows.
WITH timing AS (
    SELECT snapshot_date, account_id, count(*) AS all_rows,
           count(*) FILTER (epoch_us(loaded_at) >= epoch_us(snapshot_date + INTERVAL 48 HOUR)) AS late_rows
    FROM server_inventory
    WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot')
    GROUP BY ALL
)
SELECT snapshot_date, account_id, if(late_rows = all_rows, 'insert', 'update') AS action, late_rows,
       features.* EXCLUDE (snapshot_date, account_id)
FROM ({{account_features}}) AS features JOIN timing USING (snapshot_date, account_id)
WHERE late_rows > 0
