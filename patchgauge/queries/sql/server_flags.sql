-- Each row's cleaned statuses and flags.
SELECT row_id, state AS ec2_state, ping AS ssm_ping_status,
       ping IN ('connectionlost', '') AS is_offline,
       CASE WHEN reported > -1 THEN ln(1 + reported) END AS noncompliance_log,
       awaits_reboot::BIGINT AS pending_reboot_flag,
       coalesce(platform_details ILIKE '%windows%', false) AS is_windows,
       coalesce(platform_details ILIKE '%linux%', false) AS is_linux
FROM server_inventory JOIN ({{clean_cells}}) USING (row_id)
