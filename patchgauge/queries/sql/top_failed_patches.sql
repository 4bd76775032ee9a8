-- The twenty patches that failed on the most servers, per snapshot.
SELECT snapshot_date,
       (row_number() OVER (PARTITION BY snapshot_date ORDER BY count(DISTINCT resource_id) DESC, kb_id))::INT AS place,
       kb_id, count(DISTINCT resource_id) AS servers, count(DISTINCT account_id) AS accounts
FROM ({{saturday_open_patches}})
WHERE list_column = 'failed_patch' AND resource_id IS NOT NULL
GROUP BY snapshot_date, kb_id
QUALIFY place <= 20
