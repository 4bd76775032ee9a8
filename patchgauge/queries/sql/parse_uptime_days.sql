-- The uptimes that mention days.
SELECT row_id, uptime_days, uptime_days > 365 AS old_instance_flag
FROM server_inventory JOIN ({{clean_cells}}) USING (row_id)
WHERE uptime ILIKE '%days%'
