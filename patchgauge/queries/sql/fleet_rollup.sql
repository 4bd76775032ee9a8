-- Patch health per snapshot at three grains.
SELECT snapshot_date, grain,
       if(grain = 'fleet', 'ALL', coalesce(cloud_region, '')) AS cloud_region,
       CASE WHEN grain <> 'platform' THEN 'ALL' WHEN is_windows AND is_linux THEN 'both'
            WHEN is_windows THEN 'windows' WHEN is_linux THEN 'linux' ELSE 'neither' END AS platform,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT resource_id) AS servers,
       count(*) FILTER (is_offline) AS offline_rows,
       sum(failed_patches)::BIGINT AS failed_patches,
       sum(missing_patches)::BIGINT AS missing_patches
FROM (SELECT *, unnest(['fleet', 'region', 'platform']) AS grain FROM ({{measured_rows}}))
WHERE patch_group IN ('sat_22:00', 'sat_22:00_rollingreboot')
GROUP BY 1, 2, 3, 4
