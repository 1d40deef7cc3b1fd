-- uses: journal_income
SELECT *, strftime(i_fund_release_date, '%Y%m') AS report_month
FROM journal_income
WHERE length(order_number) > 1 AND strftime(i_order_creation_time, '%Y%m') = report_month
