SELECT
    folder_id, order_number,
    sum(list_sum([0, original_product_price, total_product_discount, buyer_refund_amount]))
        AS net_sales,
    -sum(list_sum([
        0, ams_commission_fee, administration_fee, service_fee_incl_vat_11_percent, program_fee
    ])) AS fees,
    coalesce(sum(total_income), 0) AS payout,
    CASE WHEN net_sales <> 0 THEN fees::DOUBLE / net_sales::DOUBLE WHEN fees = 0 THEN 0 END
        AS fee_ratio,
    CASE WHEN net_sales <> 0 THEN payout::DOUBLE / net_sales::DOUBLE WHEN payout = 0 THEN 0 END
        AS payout_ratio
FROM income_released
WHERE length(order_number) > 1
GROUP BY folder_id, order_number
