-- uses: store_dimension
SELECT folder_id, kind, 'raw/' || kind || '/' || folder_id AS folder_path
FROM (SELECT folder_id, unnest(['order', 'income', 'wallet']) AS kind FROM store_dimension)
