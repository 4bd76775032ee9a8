-- The feature values that differ when missing cells are the text nan.
WITH real_nulls AS ({{account_features}}),
stringified_rows AS (
    SELECT row_id, snapshot_date, coalesce(COLUMNS(* EXCLUDE (row_id, snapshot_date, loaded_at)), 'nan')
    FROM server_inventory
    WHERE account_id IS NOT NULL
), stringified AS (
    WITH server_inventory AS (FROM stringified_rows) FROM ({{account_features}})
), both_ways AS (
    SELECT snapshot_date, account_id, is_legacy, COLUMNS(* EXCLUDE (snapshot_date, account_id, is_legacy))::DOUBLE
    FROM (SELECT *, false AS is_legacy FROM real_nulls UNION ALL SELECT *, true FROM stringified)
)
SELECT snapshot_date, account_id, feature,
       max(value) FILTER (NOT is_legacy) AS value_with_nulls,
       max(value) FILTER (is_legacy) AS value_stringified
FROM (UNPIVOT both_ways ON COLUMNS(* EXCLUDE (snapshot_date, account_id, is_legacy)) INTO NAME feature VALUE value)
GROUP BY snapshot_date, account_id, feature
HAVING count(*) = 1 OR max(value) - min(value) > 1e-6
