-- uses: ranged_orders ranged_income ranged_wallet store_dimension wallet_taxonomy
WITH spread AS (
    SELECT
        folder_id, order_number,
        min(transaction_date) AS transaction_date,
        coalesce(sum(amount) FILTER (label = 'parcel_lost_full'), 0) AS w_parcel_lost_full,
        coalesce(sum(amount) FILTER (label = 'parcel_dented_full'), 0) AS w_parcel_dented_full,
        coalesce(sum(amount) FILTER (label = 'parcel_lost_half'), 0) AS w_parcel_lost_half,
        coalesce(sum(amount) FILTER (label = 'parcel_dented_half'), 0) AS w_parcel_dented_half,
        coalesce(sum(amount) FILTER (label = 'ads_balance_refill'), 0) AS w_ads_balance_refill,
        coalesce(sum(amount) FILTER (label = 'loss_compensation'), 0) AS w_loss_compensation,
        coalesce(sum(amount) FILTER (label = 'withdrawal'), 0) AS w_withdrawal,
        coalesce(sum(amount) FILTER (label = 'order_income'), 0) AS w_order_income,
        coalesce(sum(amount) FILTER (label = 'affiliate_commission'), 0) AS w_affiliate_commission,
        coalesce(sum(amount) FILTER (label = 'withdrawal_bounced'), 0) AS w_withdrawal_bounced,
        coalesce(sum(amount) FILTER (label = 'late_release'), 0) AS w_late_release,
        coalesce(sum(amount) FILTER (label = 'double_release'), 0) AS w_double_release,
        coalesce(sum(amount) FILTER (label = 'seasonal_bonus'), 0) AS w_seasonal_bonus,
        coalesce(sum(amount) FILTER (label = 'return_postage'), 0) AS w_return_postage,
        coalesce(sum(amount) FILTER (label = 'video_incentive'), 0) AS w_video_incentive,
        coalesce(sum(amount) FILTER (label = 'order_adjustment'), 0) AS w_order_adjustment,
        coalesce(sum(amount) FILTER (label = 'weight_difference'), 0) AS w_weight_difference,
        coalesce(sum(amount) FILTER (label = 'dropoff_incentive'), 0) AS w_dropoff_incentive,
        coalesce(sum(amount) FILTER (label = 'dispute_won'), 0) AS w_dispute_won,
        coalesce(sum(amount) FILTER (label = 'goodwill_credit'), 0) AS w_goodwill_credit,
        coalesce(sum(amount) FILTER (label = 'wrapping_allowance'), 0) AS w_wrapping_allowance,
        coalesce(sum(amount) FILTER (label = 'subsidy_revoked'), 0) AS w_subsidy_revoked,
        coalesce(sum(amount) FILTER (label IS NULL OR label NOT IN (
            'parcel_lost_full', 'parcel_dented_full', 'parcel_lost_half', 'parcel_dented_half',
            'ads_balance_refill', 'loss_compensation', 'withdrawal', 'order_income',
            'affiliate_commission', 'withdrawal_bounced', 'late_release', 'double_release',
            'seasonal_bonus', 'return_postage', 'video_incentive', 'order_adjustment',
            'weight_difference', 'dropoff_incentive', 'dispute_won', 'goodwill_credit',
            'wrapping_allowance', 'subsidy_revoked'
        )), 0) AS w_other_amount
    FROM ranged_wallet
    JOIN (SELECT txn_seq, database_label AS label FROM wallet_taxonomy) USING (txn_seq)
    GROUP BY folder_id, order_number
), payouts AS (
    SELECT * EXCLUDE (
        i_row_index, i_submission_number, i_buyer_username, i_buyer_payment_method, i_voucher_code,
        i_courier_service, i_courier_name, i_unnamed_column_33, i_order_creation_time,
        i_compensation, i_seller_free_shipping_promo, i_refund_to_buyer,
        i_pro_rata_coin_refund_for_return, i_pro_rata_platform_voucher_for_return,
        i_pro_rated_bank_promo_for_return, i_pro_rated_platform_promo_for_return
    ) RENAME (i_fund_release_date AS released_at)
    FROM ranged_income
)
SELECT
    strftime(o_order_creation_time, '%Y%m') AS month_order,
    strftime(released_at, '%Y%m') AS month_income,
    strftime(transaction_date, '%Y%m') AS month_wallet,
    store_id, country, currency, platform, store,
    o_order_creation_time, folder_id, order_number, o_order_status,
    coalesce(o_total_product_price, 0) AS o_total_product_price,
    released_at AS i_fund_release_date,
    coalesce(COLUMNS('^i_.*'), 0) AS "\0",
    transaction_date AS w_transaction_date,
    coalesce(COLUMNS('^w_.*'), 0) AS "\0",
    concat_ws(',', ordered, released, moved) AS merge_status
FROM (SELECT *, 'ORDER' AS ordered FROM ranged_orders)
FULL JOIN (SELECT *, 'INCOME' AS released FROM payouts) USING (folder_id, order_number)
FULL JOIN (SELECT *, 'WALLET' AS moved FROM spread) USING (folder_id, order_number)
LEFT JOIN store_dimension USING (folder_id)
WHERE EXISTS (FROM ranged_orders) AND EXISTS (FROM ranged_income) AND EXISTS (FROM ranged_wallet)
