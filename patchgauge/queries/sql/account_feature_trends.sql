-- Each account's changes since its previous snapshot.
SELECT snapshot_date, account_id,
       lag(snapshot_date) OVER account AS previous_date,
       patch_group_instances - lag(patch_group_instances) OVER account AS instances_change,
       offline_instances_percentage - lag(offline_instances_percentage) OVER account AS offline_percentage_change,
       total_missing_patch_count - lag(total_missing_patch_count) OVER account AS missing_patches_change,
       avg(total_missing_patch_count) OVER (account RANGE INTERVAL 27 DAY PRECEDING) AS missing_patches_28d_mean
FROM ({{account_features}})
WINDOW account AS (PARTITION BY account_id ORDER BY snapshot_date)
