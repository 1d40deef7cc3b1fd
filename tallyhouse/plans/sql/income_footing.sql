SELECT
    folder_id, order_number, fund_release_date, total_income,
    list_sum([
        0, original_product_price, total_product_discount, buyer_refund_amount,
        platform_product_discount, seller_borne_voucher_discount, seller_borne_cashback_coins,
        shipping_paid_by_buyer, shipping_discount_borne_by_courier, platform_free_shipping,
        shipping_fees_forwarded_to_courier, return_shipping_cost, shipping_fee_refund,
        ams_commission_fee, administration_fee, service_fee_incl_vat_11_percent, premium_fee,
        program_fee, credit_card_fee, campaign_fee, import_vat_income_tax
    ]) AS component_sum,
    total_income - component_sum AS difference
FROM income_released
WHERE total_income IS NULL OR difference <> 0
