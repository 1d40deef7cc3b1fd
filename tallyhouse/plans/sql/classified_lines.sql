-- uses: payout_lines wallet_lines
SELECT
    *,
    replace(category_1, 'Previous Month - ', '') AS category_2,
    CASE
        WHEN sort_index IN (1, 11) THEN 'Total Penjualan'
        WHEN sort_index NOT IN (9, 19) OR category_1 IN (
            'Saldo Iklan (W)', 'Previous Month - Saldo Iklan (W)', 'Penarikan Dana (W)'
        ) THEN left(category_2, -4)
        WHEN value_total > 0 THEN 'Other Wallet Income'
        ELSE 'Other Wallet Expense'
    END AS category_3,
    CASE
        WHEN category_3 IN ('Total Penjualan', 'Diskon Produk Dari Platform', 'Other Wallet Income')
            THEN 'Income'
        WHEN category_3 IN ('Penarikan Dana', 'Piutang') THEN 'Others'
        ELSE 'Expense'
    END AS category_4
FROM (FROM payout_lines UNION ALL FROM wallet_lines)
