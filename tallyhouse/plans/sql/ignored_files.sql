-- uses: export_manifest
SELECT
    file_path,
    CASE WHEN len(parts) > 2 THEN parts[2] END AS kind,
    CASE WHEN len(parts) > 3 THEN parts[3] END AS folder_id,
    modified_at,
    CASE
        WHEN parts[1] <> 'raw' OR len(parts) < 4 THEN 'outside_tree'
        WHEN parts[2] NOT IN ('order', 'income', 'wallet') THEN 'unknown_kind'
        WHEN len(parts) > 4 THEN 'subfolder'
        WHEN parts[4] LIKE '.%' THEN 'hidden'
        WHEN NOT regexp_matches(parts[4], '\.(xlsx|csv|xls)$') THEN 'file_type'
        ELSE 'unknown_store'
    END AS reason
FROM (SELECT *, string_split(file_path, '/') AS parts FROM export_files)
ANTI JOIN export_manifest USING (file_path)
UNION ALL
SELECT file_path, kind, folder_id, modified_at, 'beyond_limit'
FROM export_manifest
WHERE recency > 1000
