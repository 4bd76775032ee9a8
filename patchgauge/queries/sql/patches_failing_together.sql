-- The pairs of patches that both failed in at least three scans.
WITH failures AS (
    SELECT snapshot_date, resource_id, kb_id, count(*) OVER (PARTITION BY kb_id) AS scans
    FROM ({{saturday_open_patches}})
    WHERE list_column = 'failed_patch' AND resource_id IS NOT NULL
    GROUP BY snapshot_date, resource_id, kb_id
)
SELECT a.kb_id AS kb_a, b.kb_id AS kb_b, count(*) AS scans_both, a.scans AS scans_a, b.scans AS scans_b,
       scans_both / (scans_a + scans_b - scans_both) AS jaccard
FROM failures AS a JOIN failures AS b USING (snapshot_date, resource_id)
WHERE a.kb_id < b.kb_id
GROUP BY a.kb_id, b.kb_id, a.scans, b.scans
HAVING scans_both >= 3
