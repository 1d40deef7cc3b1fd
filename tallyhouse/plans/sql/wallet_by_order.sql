-- uses: wallet_taxonomy
SELECT
    folder_id, order_number,
    min(transaction_date) AS transaction_date,
    coalesce(sum(amount) FILTER (label = 'parcel_lost_full'), 0) AS parcel_lost_full,
    coalesce(sum(amount) FILTER (label = 'parcel_dented_full'), 0) AS parcel_dented_full,
    coalesce(sum(amount) FILTER (label = 'parcel_lost_half'), 0) AS parcel_lost_half,
    coalesce(sum(amount) FILTER (label = 'parcel_dented_half'), 0) AS parcel_dented_half,
    coalesce(sum(amount) FILTER (label = 'ads_balance_refill'), 0) AS ads_balance_refill,
    coalesce(sum(amount) FILTER (label = 'loss_compensation'), 0) AS loss_compensation,
    coalesce(sum(amount) FILTER (label = 'withdrawal'), 0) AS withdrawal,
    coalesce(sum(amount) FILTER (label = 'order_income'), 0) AS order_income,
    coalesce(sum(amount) FILTER (label = 'affiliate_commission'), 0) AS affiliate_commission,
    coalesce(sum(amount) FILTER (label = 'withdrawal_bounced'), 0) AS withdrawal_bounced,
    coalesce(sum(amount) FILTER (label = 'late_release'), 0) AS late_release,
    coalesce(sum(amount) FILTER (label = 'double_release'), 0) AS double_release,
    coalesce(sum(amount) FILTER (label = 'seasonal_bonus'), 0) AS seasonal_bonus,
    coalesce(sum(amount) FILTER (label = 'return_postage'), 0) AS return_postage,
    coalesce(sum(amount) FILTER (label = 'video_incentive'), 0) AS video_incentive,
    coalesce(sum(amount) FILTER (label = 'order_adjustment'), 0) AS order_adjustment,
    coalesce(sum(amount) FILTER (label = 'weight_difference'), 0) AS weight_difference,
    coalesce(sum(amount) FILTER (label = 'dropoff_incentive'), 0) AS dropoff_incentive,
    coalesce(sum(amount) FILTER (label = 'dispute_won'), 0) AS dispute_won,
    coalesce(sum(amount) FILTER (label = 'goodwill_credit'), 0) AS goodwill_credit,
    coalesce(sum(amount) FILTER (label = 'wrapping_allowance'), 0) AS wrapping_allowance,
    coalesce(sum(amount) FILTER (label = 'subsidy_revoked'), 0) AS subsidy_revoked,
    coalesce(sum(amount) FILTER (label IS NULL OR label NOT IN (
        'parcel_lost_full', 'parcel_dented_full', 'parcel_lost_half', 'parcel_dented_half',
        'ads_balance_refill', 'loss_compensation', 'withdrawal', 'order_income',
        'affiliate_commission', 'withdrawal_bounced', 'late_release', 'double_release',
        'seasonal_bonus', 'return_postage', 'video_incentive', 'order_adjustment',
        'weight_difference', 'dropoff_incentive', 'dispute_won', 'goodwill_credit',
        'wrapping_allowance', 'subsidy_revoked'
    )), 0) AS other_amount
FROM wallet_ledger
JOIN (SELECT txn_seq, database_label AS label FROM wallet_taxonomy) USING (txn_seq)
WHERE transaction_date IS NOT NULL AND length(order_number) > 1
GROUP BY folder_id, order_number
