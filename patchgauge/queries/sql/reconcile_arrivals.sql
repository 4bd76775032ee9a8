-- Announced files against stored files.
SELECT file_uri,
       CASE WHEN count(message_id) = 0 THEN 'unannounced' WHEN modified_at IS NULL THEN 'gone' ELSE 'announced' END AS status,
       count(DISTINCT message_id) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, modified_at
FROM ({{arrival_records}}) FULL JOIN drop_files USING (file_uri)
GROUP BY file_uri, modified_at
