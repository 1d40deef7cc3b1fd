SELECT
    folder_id,
    coalesce(sum(amount), 0) AS ledger_total,
    coalesce(sum(amount) FILTER (taken), 0) AS pivot_total,
    count(*) FILTER (taken IS NOT TRUE) AS dropped_rows,
    ledger_total - pivot_total AS difference,
    difference <> 0 AS alert
FROM (
    SELECT *, transaction_date IS NOT NULL AND length(order_number) > 1 AS taken FROM wallet_ledger
)
GROUP BY folder_id
