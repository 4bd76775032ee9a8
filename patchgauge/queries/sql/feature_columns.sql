-- The 19 features, as a select list over groups of measured rows.
count(DISTINCT resource_id) AS patch_group_instances,
count(*) FILTER (state = 'stopped') AS stopped_instances,
count(*) FILTER (state = 'running') AS running_instances,
round_even(stopped_instances / nullif(patch_group_instances, 0) * 100 * 100, 0) / 100 AS stopped_instances_percentage,
count(*) FILTER (is_offline) AS offline_instances,
count(*) FILTER (ping = 'online') AS online_instances,
round_even(offline_instances / nullif(patch_group_instances, 0) * 100 * 100, 0) / 100 AS offline_instances_percentage,
coalesce(sum(noncompliance_log), 0) AS total_noncompliance_log_score,
count(*) FILTER (awaits_reboot) AS pending_reboot_instances,
round_even(pending_reboot_instances / nullif(patch_group_instances, 0) * 100 * 100, 0) / 100 AS pending_reboot_percentage,
sum(pending_patches)::BIGINT AS total_pending_reboot_patch_count,
sum(failed_patches)::BIGINT AS total_failed_patch_patch_count,
sum(missing_patches)::BIGINT AS total_missing_patch_count,
count(*) FILTER (is_windows) AS windows_count,
count(*) FILTER (is_linux) AS linux_count,
round_even(windows_count / nullif(patch_group_instances, 0) * 100 * 100, 0) / 100 AS windows_percentage,
round_even(linux_count / nullif(patch_group_instances, 0) * 100 * 100, 0) / 100 AS linux_percentage,
sum((uptime_days > 365)::INT)::BIGINT AS old_instance_count,
round_even(old_instance_count / nullif(patch_group_instances, 0) * 100 * 100, 0) / 100 AS old_instance_percentage
