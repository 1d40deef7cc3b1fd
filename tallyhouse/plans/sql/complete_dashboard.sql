-- uses: report_lines
SELECT
    month_order, month_income, month_wallet, report_month,
    store_id, country, currency, platform, store, folder_id,
    category_1, category_2, category_3, category_4,
    coalesce(sum(COLUMNS('^(?:o_total_product_price|i_.*|w_amount|value_.*)$')), 0) AS "\0",
    sum(COLUMNS([
        'total_penjualan', 'saldo_iklan', 'beban_ongkir', 'pengembalian_dana',
        'diskon_produk_dari_platform', 'biaya_ams', 'biaya_admin', 'biaya_layanan', 'biaya_program',
        'penarikan_dana', 'piutang', 'other_wallet_income', 'other_wallet_expense'
    ])) AS "\0"
FROM (SELECT * EXCLUDE (i_order_creation_time, i_fund_release_date) FROM report_lines)
GROUP BY ALL
