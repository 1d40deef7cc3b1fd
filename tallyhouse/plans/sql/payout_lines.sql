-- Lines from orders and payouts, each with all columns of the row that it is posted from.
-- uses: monthly_journal collected_receivables released_pending
WITH journal_rows AS (
    SELECT *, false AS carried FROM monthly_journal
    UNION ALL SELECT *, true FROM collected_receivables
    UNION ALL SELECT * EXCLUDE (basis), true FROM released_pending WHERE basis = 'income'
), charges AS (
    SELECT *,
        unnest([2, 3, 4, 5, 6, 7, 8]) AS rule,
        unnest([
            'Pengembalian Dana (I)', 'Diskon Produk Dari Platform (I)', 'Beban Ongkir (I)',
            'Biaya AMS (I)', 'Biaya Admin (I)', 'Biaya Layanan (I)', 'Biaya Program (I)'
        ]) AS label,
        unnest([
            i_buyer_refund_amount,
            i_platform_product_discount,
            list_sum([
                i_seller_borne_voucher_discount, i_seller_borne_cashback_coins,
                i_shipping_paid_by_buyer, i_shipping_discount_borne_by_courier,
                i_platform_free_shipping, i_shipping_fees_forwarded_to_courier,
                i_return_shipping_cost, i_shipping_fee_refund
            ]),
            i_ams_commission_fee,
            i_administration_fee,
            i_service_fee_incl_vat_11_percent,
            i_program_fee
        ]) AS amount
    FROM journal_rows
    WHERE carried OR sheet_wp = 1
), lines AS (
    SELECT * REPLACE (
        rule + 10 * carried::INT AS rule, if(carried, 'Previous Month - ', '') || label AS label
    ) FROM charges
    UNION ALL
    SELECT *, 1, 'Penjualan Kotor (O)', o_total_product_price
    FROM journal_rows WHERE NOT carried AND sheet_omset = 1
    UNION ALL
    SELECT *, 10, 'Piutang (O)', -o_total_product_price
    FROM journal_rows WHERE NOT carried AND sheet_omset = 1 AND sheet_piutang = 1
    UNION ALL
    SELECT *, 11, 'Previous Month - Piutang (I)',
        list_sum([i_original_product_price, i_total_product_discount])
    FROM journal_rows WHERE carried
)
SELECT
    * EXCLUDE (carried, rule, label, amount),
    if(sheet_piutang = 1, 0, amount) AS value_withdrawn,
    if(sheet_piutang = 1, amount, 0) AS value_pending,
    amount AS value_total,
    greatest(amount, 0) AS value_debit,
    least(amount, 0) AS value_credit,
    label AS category_1,
    rule AS sort_index
FROM lines
WHERE amount <> 0
