-- The snapshots in which a running server was unreachable for the third week in a row.
WITH silent AS (
    SELECT resource_id, snapshot_date
    FROM server_inventory JOIN ({{clean_cells}}) USING (row_id)
    WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot') AND resource_id IS NOT NULL
      AND state = 'running' AND ping IN ('connectionlost', '')
)
SELECT resource_id, snapshot_date FROM silent
INTERSECT SELECT resource_id, snapshot_date + 7 FROM silent
INTERSECT SELECT resource_id, snapshot_date + 14 FROM silent
