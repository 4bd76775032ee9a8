-- Each account's rows, by how their patch group relates to the Saturday groups.
WITH spelled AS (
    SELECT snapshot_date, account_id, coalesce(patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot'), false) AS is_exact,
           lower(regexp_replace(coalesce(patch_group, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS meant
    FROM server_inventory
    WHERE account_id IS NOT NULL
)
SELECT snapshot_date, account_id, count(*) AS row_count,
       count(*) FILTER (is_exact) AS saturday_rows,
       count(*) FILTER (NOT is_exact AND meant IN ('sat_22:00', 'sat_22:00_rollingreboot')) AS near_miss_rows,
       count(*) FILTER (meant = '') AS unassigned_rows,
       row_count - saturday_rows - near_miss_rows - unassigned_rows AS other_rows
FROM spelled
GROUP BY snapshot_date, account_id
