SELECT
    folder_id, order_number, fund_release_date, total_income,
    count(*) OVER (PARTITION BY folder_id, order_number) AS payouts
FROM income_released
WHERE length(order_number) > 1
QUALIFY payouts > 1
