-- uses: monthly_journal
SELECT
    folder_id, report_month, merge_status,
    count(*) AS journal_rows,
    coalesce(sum(o_total_product_price) FILTER (sheet_omset = 1), 0) AS sold,
    coalesce(sum(o_total_product_price) FILTER (sheet_wp = 1), 0) AS settled,
    coalesce(sum(o_total_product_price) FILTER (sheet_piutang = 1), 0) AS receivable,
    coalesce(sum(i_total_income), 0) AS released,
    coalesce(sum(w_amount), 0) AS wallet_amount
FROM monthly_journal
GROUP BY ALL
