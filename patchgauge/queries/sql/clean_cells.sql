-- Each row's status cells, trimmed, and the numbers that they hold.
WITH trimmed AS (
    SELECT row_id, regexp_replace(COLUMNS('ec2_state|ssm_ping_status|count|reboot|uptime'),
                                  '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM server_inventory
)
SELECT row_id,
       lower(ec2_state) AS state,
       lower(coalesce(ssm_ping_status, '')) AS ping,
       coalesce(installed_pending_reboot, '') NOT IN ('', '[]') AS awaits_reboot,
       coalesce(total_noncompliant_count, '') AS reported_text,
       CASE WHEN regexp_full_match(reported_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(reported_text AS DOUBLE)) THEN try_cast(reported_text AS DOUBLE) END AS reported,
       try_cast(regexp_extract(uptime, '^([+-]?\d+) +days$', 1) AS BIGINT) AS uptime_days
FROM trimmed
