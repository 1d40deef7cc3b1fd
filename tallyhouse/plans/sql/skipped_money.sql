-- uses: order_totals movements monthly_journal store_dimension
WITH amounts AS (
    SELECT folder_id, strftime(order_day, '%Y%m') AS report_month, total_product_price
    FROM order_totals
    UNION ALL BY NAME
    SELECT folder_id, strftime(fund_release_date, '%Y%m') AS report_month, total_income
    FROM income_released
    WHERE length(order_number) > 1
    UNION ALL BY NAME SELECT folder_id, month_wallet AS report_month, amount FROM movements
)
SELECT
    folder_id, report_month,
    if(folder_id IN (SELECT folder_id FROM store_dimension), 'empty_source', 'unknown_store')
        AS reason,
    coalesce(sum(total_product_price), 0) AS order_total,
    coalesce(sum(total_income), 0) AS income_total,
    coalesce(sum(amount), 0) AS wallet_total
FROM amounts ANTI JOIN monthly_journal USING (folder_id, report_month)
WHERE report_month BETWEEN '202312' AND '202504'
GROUP BY folder_id, report_month
