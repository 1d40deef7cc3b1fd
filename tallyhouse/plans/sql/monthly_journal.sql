-- uses: order_totals same_month_income withdrawal_walk source_completeness store_dimension
WITH orders AS (
    SELECT *, strftime(order_day, '%Y%m') AS report_month, 1 AS merge_helper, 'ORDER' AS ordered
    FROM order_totals
), payouts AS (
    SELECT * EXCLUDE (
        i_row_index, i_submission_number, i_buyer_username, i_buyer_payment_method, i_voucher_code,
        i_courier_service, i_courier_name, i_unnamed_column_33
    ), 1 AS merge_helper, 'INCOME' AS released
    FROM same_month_income
), wallet AS (
    SELECT
        *,
        month_wallet AS report_month,
        is_credit::INT AS merge_helper,
        is_credit::INT AS wp_described_as_income,
        EXISTS (
            FROM orders AS o
            WHERE o.folder_id = w.folder_id AND o.order_number = w.order_number
                AND o.report_month = w.month_wallet
        )::INT AS wp_this_month_order,
        'WALLET' AS moved
    FROM withdrawal_walk AS w
)
SELECT
    strftime(order_day, '%Y%m') AS month_order,
    strftime(i_fund_release_date, '%Y%m') AS month_income,
    month_wallet, report_month, store_id, country, currency, platform, store,
    order_day::TIMESTAMP AS o_order_creation_time,
    folder_id, order_number,
    total_product_price AS o_total_product_price,
    merge_helper,
    COLUMNS('^i_'),
    COLUMNS('^(transaction_.*|description|amount|status|ending_balance)$') AS "w_\1",
    wp_has_been_withdrawn, wp_this_month_order, wp_described_as_income,
    concat_ws(',', ordered, released, moved) AS merge_status,
    (ordered IS NOT NULL)::INT AS sheet_omset,
    CASE
        WHEN wp_has_been_withdrawn = 1 AND wp_this_month_order = 1 AND wp_described_as_income = 1
            THEN 1
        WHEN sheet_omset = 1 AND i_total_income = 0 THEN 1
        ELSE 0
    END AS sheet_wp,
    CASE
        WHEN wp_described_as_income = 0 OR i_total_income = 0 OR wp_has_been_withdrawn = 1 THEN 0
        ELSE 1
    END AS sheet_piutang
FROM orders
FULL JOIN payouts USING (folder_id, report_month, order_number, merge_helper)
FULL JOIN wallet USING (folder_id, report_month, order_number, merge_helper)
JOIN source_completeness USING (folder_id, report_month)
JOIN store_dimension USING (folder_id)
WHERE complete
