-- uses: export_folders export_manifest
SELECT
    folder_id, kind,
    count(file_path) AS file_count,
    min(file_path) FILTER (recency = 1) AS file_path,
    max(modified_at) AS modified_at
FROM export_folders LEFT JOIN export_manifest USING (folder_id, kind)
GROUP BY folder_id, kind
