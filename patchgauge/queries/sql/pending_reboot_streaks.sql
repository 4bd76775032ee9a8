-- Runs of three or more weeks with patches waiting for a reboot.
WITH waiting AS (
    SELECT resource_id, snapshot_date, max(pending_patches) AS patches
    FROM ({{measured_rows}})
    WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot') AND resource_id IS NOT NULL AND pending_patches > 0
    GROUP BY ALL
), starts AS (
    SELECT resource_id, snapshot_date AS first_date, dayofweek(snapshot_date) AS weekday
    FROM waiting ANTI JOIN (SELECT resource_id, snapshot_date + 7 AS snapshot_date FROM waiting) USING (resource_id, snapshot_date)
)
SELECT waiting.resource_id, first_date, max(snapshot_date) AS last_date, count(*) AS weeks, max(patches) AS peak_patches
FROM waiting
ASOF JOIN starts ON starts.resource_id = waiting.resource_id AND weekday = dayofweek(snapshot_date) AND snapshot_date >= first_date
GROUP BY waiting.resource_id, first_date
HAVING weeks >= 3
