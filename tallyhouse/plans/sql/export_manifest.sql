-- uses: export_folders
SELECT
    file_path, kind, folder_id, file_name, modified_at,
    octet_length(file_bytes) AS size_bytes,
    row_number() OVER (PARTITION BY folder_path ORDER BY modified_at DESC, file_path)::INT
        AS recency
FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name FROM export_files)
JOIN export_folders ON file_path = folder_path || '/' || file_name
WHERE file_name NOT LIKE '.%'
    AND (file_name LIKE '%.xlsx' OR file_name LIKE '%.csv' OR file_name LIKE '%.xls')
