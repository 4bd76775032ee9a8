-- The periods in which a server's tracked values stayed the same.
WITH weekly AS (
    SELECT resource_id, snapshot_date, account_id, patch_group, state, ping
    FROM server_inventory JOIN ({{clean_cells}}) USING (row_id)
    WHERE resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource_id, snapshot_date ORDER BY loaded_at DESC, row_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY resource_id, account_id, patch_group, state, ping ORDER BY snapshot_date) AS island
    FROM weekly
)
SELECT resource_id, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY resource_id ORDER BY min(snapshot_date)) AS valid_to,
       account_id, patch_group, state AS ec2_state, ping AS ssm_ping_status, count(*) AS snapshots
FROM islands
GROUP BY resource_id, account_id, patch_group, state, ping, island
