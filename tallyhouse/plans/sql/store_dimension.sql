-- uses: store_documents
SELECT
    entry.key AS folder_id,
    entry.value ->> 0 AS store_id,
    entry.value ->> 1 AS country,
    entry.value ->> 2 AS currency,
    entry.value ->> 3 AS platform,
    entry.value ->> 4 AS store,
    slot_no
FROM store_documents, json_each(store_json) AS entry
QUALIFY row_number() OVER (PARTITION BY entry.key ORDER BY slot_no DESC, entry.id DESC) = 1
