-- The errors of predicting each label by that of the week before.
WITH valid_labels AS ({{merge_label_reports}}),
paired AS (
    SELECT this.snapshot_date, this.compliance_percentage AS actual, earlier.compliance_percentage - actual AS miss
    FROM valid_labels AS this
    JOIN valid_labels AS earlier ON earlier.account_id = this.account_id AND earlier.snapshot_date + 7 = this.snapshot_date
)
SELECT snapshot_date, count(*) AS pairs, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       CASE WHEN pairs < 2 THEN NULL
            WHEN count(DISTINCT actual) = 1 THEN (mae = 0)::DOUBLE
            ELSE 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM paired
GROUP BY snapshot_date
