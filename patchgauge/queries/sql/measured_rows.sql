-- The inventory with everything that is derived from a single row.
SELECT *
FROM server_inventory
JOIN ({{clean_cells}}) USING (row_id)
JOIN (SELECT * EXCLUDE (ec2_state, ssm_ping_status) FROM ({{server_flags}})) USING (row_id)
JOIN ({{count_patches_in_state}}) USING (row_id)
