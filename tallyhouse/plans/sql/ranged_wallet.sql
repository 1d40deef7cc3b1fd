-- uses: movements
SELECT *
FROM movements
WHERE length(order_number) > 1 AND transaction_date::DATE BETWEEN '2024-01-01' AND '2025-04-30'
QUALIFY transaction_type IS DISTINCT FROM 'Penarikan Dana' OR row_number() OVER (
    PARTITION BY folder_id, transaction_date::DATE, amount ORDER BY transaction_date, txn_seq
) = 1
