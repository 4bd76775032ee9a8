-- Each account with the smallest account that it reaches through shared servers.
WITH RECURSIVE listings AS (
    SELECT DISTINCT account_id, resource_id FROM server_inventory WHERE account_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.account_id AS source, b.account_id AS target
    FROM listings AS a JOIN listings AS b USING (resource_id)
    WHERE starts_with(resource_id, 'i-')
), reached(account_id, other) AS (
    SELECT account_id, account_id FROM listings
    UNION
    SELECT account_id, target FROM reached JOIN links ON source = other
)
SELECT account_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY account_id
