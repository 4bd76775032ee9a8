-- Each folder's records, split wherever more than 15 minutes pass.
WITH spaced AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY input_path ORDER BY sent_at) > INTERVAL 15 MINUTE AS follows_gap
    FROM ({{arrival_records}})
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY input_path ORDER BY sent_at) AS burst
    FROM spaced
)
SELECT input_path, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS record_count, count(DISTINCT file_uri) AS file_count
FROM numbered
GROUP BY input_path, burst
