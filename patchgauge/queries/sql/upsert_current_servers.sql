-- Each server's newest row.
SELECT resource_id, row_id, snapshot_date, min(snapshot_date) OVER (PARTITION BY resource_id) AS first_snapshot_date,
       account_id, patch_group, ec2_state, ssm_ping_status, uptime
FROM server_inventory
WHERE resource_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY snapshot_date DESC, loaded_at DESC, row_id DESC) = 1
