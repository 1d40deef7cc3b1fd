-- uses: order_totals
SELECT
    folder_id, order_number, line_count, income_rows, ordered, paid_price,
    paid_price - ordered AS difference
FROM (
    SELECT folder_id, order_number, sum(line_count)::BIGINT AS line_count,
        coalesce(sum(total_product_price), 0) AS ordered
    FROM order_totals GROUP BY ALL
)
JOIN (
    SELECT folder_id, order_number, count(*) AS income_rows,
        coalesce(sum(original_product_price), 0) + coalesce(sum(total_product_discount), 0)
            AS paid_price
    FROM income_released GROUP BY ALL
) USING (folder_id, order_number)
WHERE difference <> 0
