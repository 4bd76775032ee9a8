-- The account features that have a label, with that label.
SELECT features.*, compliance_percentage
FROM ({{account_features}}) AS features JOIN ({{merge_label_reports}}) USING (snapshot_date, account_id)
