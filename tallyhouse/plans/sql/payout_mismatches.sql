-- uses: movements
SELECT
    folder_id, order_number,
    coalesce(released, 0) AS income_total,
    coalesce(credited, 0) AS wallet_total,
    wallet_total - income_total AS difference,
    CASE
        WHEN credits IS NULL THEN 'no_credit' WHEN payouts IS NULL THEN 'no_payout' ELSE 'amount'
    END AS problem
FROM (
    SELECT folder_id, order_number, count(*) AS payouts, sum(total_income) AS released
    FROM income_released GROUP BY ALL
)
FULL JOIN (
    SELECT folder_id, order_number, count(*) AS credits, sum(amount) AS credited
    FROM movements WHERE is_credit GROUP BY ALL
) USING (folder_id, order_number)
WHERE length(order_number) > 1 AND difference <> 0
