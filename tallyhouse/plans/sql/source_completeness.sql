-- uses: store_months order_totals same_month_income movements
WITH counted AS (
    SELECT
        folder_id, report_month,
        (SELECT count(*) FROM order_totals AS o
         WHERE o.folder_id = m.folder_id
            AND strftime(order_day, '%Y%m') = m.report_month) AS order_count,
        (SELECT count(*) FROM same_month_income AS i
         WHERE i.folder_id = m.folder_id AND i.report_month = m.report_month) AS income_count,
        (SELECT count(*) FROM movements AS w
         WHERE w.folder_id = m.folder_id AND w.month_wallet = m.report_month) AS wallet_count
    FROM store_months AS m
)
SELECT
    *,
    least(order_count, income_count, wallet_count) > 0 AS complete,
    concat_ws(
        ',',
        CASE WHEN order_count = 0 THEN 'order' END,
        CASE WHEN income_count = 0 THEN 'income' END,
        CASE WHEN wallet_count = 0 THEN 'wallet' END
    ) AS missing_sources
FROM counted
