-- All account features, with their label if they have one.
SELECT features.*, label_id, compliance_percentage
FROM ({{account_features}}) AS features LEFT JOIN ({{merge_label_reports}}) USING (snapshot_date, account_id)
