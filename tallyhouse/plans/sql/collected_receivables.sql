-- uses: monthly_journal order_journal carry_months store_months
WITH candidates AS (
    SELECT
        report_month, edge_month, collect_months, oldest_month,
        j.* EXCLUDE (
            o_order_status, i_row_index, i_submission_number, i_buyer_username, i_voucher_code,
            i_buyer_payment_method, i_courier_service, i_courier_name, i_unnamed_column_33
        )
    FROM carry_months
    JOIN store_months AS m USING (folder_id, report_month)
    SEMI JOIN monthly_journal USING (folder_id, report_month)
    JOIN order_journal AS j USING (folder_id)
    SEMI JOIN monthly_journal AS r
        ON r.folder_id = j.folder_id AND r.order_number = j.order_number AND r.sheet_piutang = 1
        AND r.month_order BETWEEN m.oldest_month AND m.previous_month
), settled AS (
    SELECT c.*, w.wp_has_been_withdrawn, w.wp_this_month_order, w.wp_described_as_income,
        w.sheet_omset, w.sheet_wp, w.sheet_piutang
    FROM candidates AS c
    JOIN monthly_journal AS w USING (folder_id, order_number)
    WHERE c.month_income BETWEEN c.oldest_month AND c.report_month
        AND list_contains(c.collect_months, w.month_wallet)
        AND w.wp_described_as_income = 1 AND w.sheet_piutang = 0
), refunded AS (
    SELECT *, 1 AS sheet_piutang
    FROM candidates
    SEMI JOIN settled AS in_month USING (folder_id, report_month)
    ANTI JOIN settled AS of_order USING (folder_id, report_month, order_number)
    WHERE month_income >= report_month AND i_total_income = 0 AND month_wallet IS NULL
)
SELECT * EXCLUDE (edge_month, collect_months, oldest_month)
FROM (
    (FROM monthly_journal LIMIT 0)
    UNION ALL BY NAME (FROM settled)
    UNION ALL BY NAME (FROM refunded)
)
WHERE (month_wallet = edge_month) IS NOT TRUE
