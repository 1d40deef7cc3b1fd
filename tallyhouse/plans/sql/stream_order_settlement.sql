-- uses: movements
SELECT
    folder_id, order_number,
    concat_ws(',', ordered, released, moved) AS merge_status,
    order_total, income_total, wallet_total, credited_at
FROM (
    SELECT folder_id, order_number, 'ORDER' AS ordered, sum(total_product_price) AS order_total
    FROM order_lines GROUP BY ALL
)
FULL JOIN (
    SELECT folder_id, order_number, 'INCOME' AS released, sum(total_income) AS income_total
    FROM income_released GROUP BY ALL
) USING (folder_id, order_number)
FULL JOIN (
    SELECT folder_id, order_number, 'WALLET' AS moved, sum(amount) AS wallet_total,
        min(transaction_date) AS credited_at
    FROM movements WHERE is_credit GROUP BY ALL
) USING (folder_id, order_number)
WHERE length(order_number) > 1
