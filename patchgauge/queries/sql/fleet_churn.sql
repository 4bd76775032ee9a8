-- Each account's added, removed and kept servers between neighbouring snapshots.
WITH steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM server_inventory)
    QUALIFY previous_date IS NOT NULL
), listed AS (
    SELECT DISTINCT snapshot_date AS listed_on, account_id, resource_id
    FROM server_inventory
    WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot') AND account_id IS NOT NULL AND resource_id IS NOT NULL
)
SELECT snapshot_date, account_id, previous_date,
       count(*) FILTER (earlier.listed_on IS NULL) AS added_servers,
       count(*) FILTER (later.listed_on IS NULL) AS removed_servers,
       count(*) - added_servers - removed_servers AS kept_servers
FROM (FROM steps JOIN listed ON listed_on = previous_date) AS earlier
FULL JOIN (FROM steps JOIN listed ON listed_on = snapshot_date) AS later
    USING (snapshot_date, previous_date, account_id, resource_id)
GROUP BY snapshot_date, account_id, previous_date
