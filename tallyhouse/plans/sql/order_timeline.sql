WITH history AS (
    SELECT folder_id, order_number, 1 AS rank, 'ORDER' AS source, order_creation_time AS event_time,
        sum(total_product_price) AS amount, NULL::VARCHAR AS description
    FROM order_lines
    GROUP BY folder_id, order_number, order_creation_time
    UNION ALL
    SELECT folder_id, order_number, 2, 'INCOME', fund_release_date, total_income, NULL
    FROM income_released
    UNION ALL
    SELECT folder_id, order_number, 3, 'WALLET', transaction_date, amount, description
    FROM wallet_ledger
)
SELECT
    folder_id, order_number,
    row_number() OVER (
        PARTITION BY folder_id, order_number
        ORDER BY event_time NULLS LAST, rank, amount NULLS LAST, description NULLS LAST
    )::INT AS step_no,
    source, event_time, amount, description
FROM history
WHERE length(order_number) > 1
