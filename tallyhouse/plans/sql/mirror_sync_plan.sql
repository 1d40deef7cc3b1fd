-- uses: export_folders mirrored_files
SELECT folder_path, file_name, 'upload' AS direction
FROM mirrored_files
ANTI JOIN (FROM remote_files WHERE NOT trashed) USING (folder_path, file_name)
WHERE file_path = folder_path || '/' || file_name
UNION
SELECT folder_path, file_name, 'download'
FROM remote_files
SEMI JOIN export_folders USING (folder_path)
ANTI JOIN mirrored_files USING (folder_path, file_name)
WHERE NOT trashed
