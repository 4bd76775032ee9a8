-- The age features of the accounts that have an uptime in days.
SELECT snapshot_date, account_id, old_instance_count, old_instance_percentage
FROM ({{account_features}})
WHERE old_instance_count IS NOT NULL
