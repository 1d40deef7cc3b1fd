-- uses: classified_lines order_journal_wide store_months
WITH known AS (
    SELECT *
    FROM store_months JOIN order_journal_wide USING (folder_id)
    WHERE month_order BETWEEN oldest_month AND report_month
    QUALIFY row_number() OVER (
        PARTITION BY folder_id, report_month, order_number
        ORDER BY o_order_creation_time, i_fund_release_date NULLS LAST
    ) = 1
)
SELECT
    l.* REPLACE (
        coalesce(l.month_order, k.month_order) AS month_order,
        coalesce(l.month_income, k.month_income) AS month_income,
        coalesce(l.month_wallet, k.month_wallet) AS month_wallet,
        coalesce(l.o_order_creation_time, k.o_order_creation_time) AS o_order_creation_time,
        coalesce(l.i_fund_release_date, k.i_fund_release_date) AS i_fund_release_date,
        coalesce(l.w_transaction_date, k.w_transaction_date) AS w_transaction_date
    ),
    if(category_3 = 'Total Penjualan', value_total, 0) AS total_penjualan,
    if(category_3 = 'Saldo Iklan', value_total, 0) AS saldo_iklan,
    if(category_3 = 'Beban Ongkir', value_total, 0) AS beban_ongkir,
    if(category_3 = 'Pengembalian Dana', value_total, 0) AS pengembalian_dana,
    if(category_3 = 'Diskon Produk Dari Platform', value_total, 0) AS diskon_produk_dari_platform,
    if(category_3 = 'Biaya AMS', value_total, 0) AS biaya_ams,
    if(category_3 = 'Biaya Admin', value_total, 0) AS biaya_admin,
    if(category_3 = 'Biaya Layanan', value_total, 0) AS biaya_layanan,
    if(category_3 = 'Biaya Program', value_total, 0) AS biaya_program,
    if(category_3 = 'Penarikan Dana', value_total, 0) AS penarikan_dana,
    if(category_3 = 'Piutang', value_total, 0) AS piutang,
    if(category_3 = 'Other Wallet Income', value_total, 0) AS other_wallet_income,
    if(category_3 = 'Other Wallet Expense', value_total, 0) AS other_wallet_expense
FROM classified_lines AS l LEFT JOIN known AS k USING (folder_id, report_month, order_number)
