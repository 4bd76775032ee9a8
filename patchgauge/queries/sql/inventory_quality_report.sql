-- The rows with each defect, per snapshot.
WITH inspected AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_date, resource_id) AS listings,
           row_id IN (SELECT row_id FROM ({{quarantine_patch_cells}})) AS is_malformed
    FROM server_inventory JOIN ({{clean_cells}}) USING (row_id)
)
SELECT snapshot_date, count(*) AS row_count,
       count(*) - count(account_id) AS null_account_rows,
       count(*) - count(resource_id) AS null_resource_rows,
       count(DISTINCT resource_id) FILTER (listings > 1) AS repeated_servers,
       count(*) FILTER (ping NOT IN ('online', 'connectionlost', 'inactive', '')) AS unknown_ping_rows,
       count(*) FILTER (reported_text <> '' AND (reported IS NULL OR reported < 0)) AS bad_count_rows,
       count(*) FILTER (uptime ILIKE '%days%' AND uptime_days IS NULL) AS bad_uptime_rows,
       count(*) FILTER (is_malformed) AS malformed_list_rows
FROM inspected
GROUP BY snapshot_date
