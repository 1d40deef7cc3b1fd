-- uses: ranged_orders ranged_income ranged_wallet store_dimension
SELECT
    strftime(o_order_creation_time, '%Y%m') AS month_order,
    strftime(i_fund_release_date, '%Y%m') AS month_income,
    month_wallet, store_id, country, currency, platform, store,
    o_order_creation_time, folder_id, order_number, o_order_status, o_total_product_price,
    merge_helper,
    COLUMNS('^i_'),
    COLUMNS('^(transaction_.*|description|amount|status|ending_balance)$') AS "w_\1",
    concat_ws(',', ordered, released, moved) AS merge_status
FROM (SELECT *, 1 AS merge_helper, 'ORDER' AS ordered FROM ranged_orders)
FULL JOIN (SELECT *, 1 AS merge_helper, 'INCOME' AS released FROM ranged_income)
    USING (folder_id, order_number, merge_helper)
FULL JOIN (SELECT *, is_credit::INT AS merge_helper, 'WALLET' AS moved FROM ranged_wallet)
    USING (folder_id, order_number, merge_helper)
LEFT JOIN store_dimension USING (folder_id)
WHERE EXISTS (FROM ranged_orders) AND EXISTS (FROM ranged_income) AND EXISTS (FROM ranged_wallet)
