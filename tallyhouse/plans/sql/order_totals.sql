SELECT
    folder_id, order_number,
    order_creation_time::DATE AS order_day,
    count(*) AS line_count,
    sum(total_product_price) AS total_product_price
FROM order_lines
WHERE upper(order_status) <> 'BATAL'
    AND length(order_number) > 1
    AND order_creation_time IS NOT NULL
GROUP BY ALL
