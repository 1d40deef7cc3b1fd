-- uses: journal_income
SELECT *
FROM journal_income
WHERE length(order_number) > 1 AND i_order_creation_time::DATE BETWEEN '2024-01-01' AND '2025-04-30'
