-- The patches that are in the state that their list stands for.
SELECT row_id, list_column, kb_id
FROM ({{parse_patch_lists}})
WHERE lower(regexp_replace(patch_state, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) = CASE list_column
    WHEN 'installed_pending_reboot' THEN 'installedpendingreboot'
    WHEN 'failed_patch' THEN 'failed'
    ELSE 'missing' END
