SELECT
    folder_id, order_number,
    order_creation_time::DATE::TIMESTAMP AS o_order_creation_time,
    order_status AS o_order_status,
    sum(total_product_price) AS o_total_product_price
FROM order_lines
WHERE length(order_number) > 1 AND order_creation_time::DATE BETWEEN '2024-01-01' AND '2025-04-30'
GROUP BY ALL
