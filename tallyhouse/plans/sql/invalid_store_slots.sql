-- uses: store_documents
SELECT slot_no, store_json
FROM store_config ANTI JOIN store_documents USING (slot_no)
WHERE store_json <> ''
