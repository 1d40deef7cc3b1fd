SELECT
    upper(number) AS order_number,
    count(DISTINCT folder_id)::INT AS store_count,
    list(DISTINCT folder_id ORDER BY folder_id) AS folder_ids,
    count(*) AS source_rows
FROM (
    SELECT folder_id, order_number AS number FROM order_lines
    UNION ALL SELECT folder_id, order_number FROM income_released
    UNION ALL SELECT folder_id, order_number FROM wallet_ledger
)
WHERE length(number) > 1
GROUP BY upper(number)
HAVING store_count > 1
