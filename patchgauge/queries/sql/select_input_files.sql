-- Each folder and its first workbook by name.
SELECT regexp_replace(file_uri, '[^/]*$', '') AS folder, count(*) AS file_count,
       count(*) FILTER (file_uri LIKE '%.xlsx') AS workbook_count,
       min(file_uri) FILTER (file_uri LIKE '%.xlsx') AS chosen_uri
FROM drop_files
GROUP BY folder
