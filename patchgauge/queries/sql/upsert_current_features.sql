-- Each account's newest features.
SELECT account_id, snapshot_date, min(snapshot_date) OVER (PARTITION BY account_id) AS first_snapshot_date,
       * EXCLUDE (account_id, snapshot_date)
FROM ({{account_features}})
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY account_id)
