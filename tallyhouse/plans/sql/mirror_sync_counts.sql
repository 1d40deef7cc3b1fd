-- uses: export_folders mirrored_files mirror_sync_plan
SELECT
    folder_path,
    count(*) FILTER (what = 'local') AS local_files,
    count(*) FILTER (what = 'remote') AS remote_files,
    count(*) FILTER (what = 'upload') AS uploads,
    count(*) FILTER (what = 'download') AS downloads
FROM (
    SELECT folder_path, 'local' AS what FROM mirrored_files
    UNION ALL SELECT folder_path, 'remote' FROM remote_files WHERE NOT trashed
    UNION ALL SELECT folder_path, direction FROM mirror_sync_plan
)
SEMI JOIN export_folders USING (folder_path)
GROUP BY folder_path
