-- uses: export_folders
SELECT folder_path, string_split(file_path, '/')[-1] AS file_name, file_path
FROM export_folders JOIN export_files ON starts_with(file_path, folder_path || '/')
