-- uses: report_lines
SELECT
    folder_id, report_month,
    sum(COLUMNS([
        'total_penjualan', 'saldo_iklan', 'beban_ongkir', 'pengembalian_dana',
        'diskon_produk_dari_platform', 'biaya_ams', 'biaya_admin', 'biaya_layanan', 'biaya_program',
        'penarikan_dana', 'piutang', 'other_wallet_income', 'other_wallet_expense'
    ])) AS "\0",
    coalesce(sum(value_total) FILTER (category_4 = 'Income'), 0) AS income_total,
    coalesce(sum(value_total) FILTER (category_4 = 'Expense'), 0) AS expense_total,
    income_total + expense_total AS net_result
FROM report_lines
GROUP BY folder_id, report_month
