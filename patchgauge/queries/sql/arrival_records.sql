-- The valid records of the notifications, once per message.
WITH messages AS (
    SELECT DISTINCT message_id, sent_at, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.Records[*]') END AS records
    FROM arrival_events
), elements AS (
    SELECT message_id, sent_at, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM messages
), fields AS (
    SELECT *, record ->> '$.s3.bucket.name' AS bucket, record ->> '$.s3.object.key' AS key
    FROM elements
)
SELECT message_id, sent_at, record_no,
       's3://' || bucket || '/' || url_decode(replace(key, '+', ' ')) AS file_uri,
       coalesce(record ->> '$.s3.object.sequencer', '') AS sequencer,
       regexp_replace(file_uri, '[^/]*$', '') AS input_path
FROM fields
WHERE bucket <> '' AND regexp_full_match(key, '([^%]|%[0-9A-Fa-f]{2})+')
