-- The last valid report per snapshot and account.
SELECT snapshot_date, account_id, label_id, compliance_percentage, reported_at
FROM compliance_labels
WHERE account_id IS NOT NULL AND snapshot_date IS NOT NULL AND compliance_percentage BETWEEN 0 AND 100
  AND NOT isnan(compliance_percentage)
QUALIFY row_number() OVER (PARTITION BY snapshot_date, account_id ORDER BY reported_at DESC, label_id DESC) = 1
