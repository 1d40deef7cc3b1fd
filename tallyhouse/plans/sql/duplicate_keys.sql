-- uses: movements
SELECT
    folder_id, order_number,
    count(*) FILTER (source = 'order') AS order_versions,
    count(*) FILTER (source = 'income') AS income_rows,
    count(*) FILTER (source = 'wallet') AS credit_rows,
    greatest(order_versions, 1) * greatest(income_rows, 1) * greatest(credit_rows, 1)
        AS combinations
FROM (
    SELECT folder_id, order_number, 'order' AS source
    FROM order_lines
    GROUP BY folder_id, order_number, order_status, order_creation_time::DATE
    UNION ALL SELECT folder_id, order_number, 'income' FROM income_released
    UNION ALL SELECT folder_id, order_number, 'wallet' FROM movements WHERE is_credit
)
WHERE length(order_number) > 1
GROUP BY folder_id, order_number
HAVING combinations > 1
