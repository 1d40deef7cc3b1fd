-- The settings slots that are a JSON object of arrays.
SELECT slot_no, store_json
FROM store_config
WHERE CASE WHEN json_valid(store_json) THEN
    json_type(store_json) = 'OBJECT'
    AND len(list_filter(json_type(store_json, '$.*'), lambda kind: kind <> 'ARRAY')) = 0
END
