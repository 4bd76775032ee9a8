-- Per snapshot, the keys that have features, a label or both.
SELECT snapshot_date,
       count(*) FILTER (patch_group_instances IS NOT NULL AND label_id IS NOT NULL) AS labelled_accounts,
       count(*) FILTER (label_id IS NULL) AS unlabelled_accounts,
       count(*) FILTER (patch_group_instances IS NULL) AS orphan_labels,
       coalesce(sum(patch_group_instances) FILTER (label_id IS NULL), 0)::BIGINT AS unlabelled_instances
FROM ({{account_features}}) FULL JOIN ({{merge_label_reports}}) USING (snapshot_date, account_id)
GROUP BY snapshot_date
