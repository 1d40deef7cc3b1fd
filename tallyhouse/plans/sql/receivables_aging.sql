-- uses: order_totals movements
SELECT
    folder_id,
    CASE
        WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
        WHEN age <= 365 THEN '91-365' ELSE '366+'
    END AS age_band,
    count(*) AS open_orders,
    coalesce(sum(total_product_price), 0) AS open_amount,
    min(order_day) AS oldest_day
FROM (SELECT *, DATE '2025-03-31' - order_day AS age FROM order_totals)
ANTI JOIN (FROM movements WHERE is_credit AND transaction_date::DATE <= '2025-03-31')
    USING (folder_id, order_number)
ANTI JOIN (FROM income_released WHERE total_income = 0 AND fund_release_date::DATE <= '2025-03-31')
    USING (folder_id, order_number)
WHERE age >= 0
GROUP BY ALL
