-- uses: monthly_journal carry_months journal_income
WITH waiting AS (
    SELECT COLUMNS(lambda name:
        NOT starts_with(name, 'i_') AND name NOT IN ('month_order', 'month_income', 'report_month')
    )
    FROM monthly_journal
    WHERE wp_has_been_withdrawn = 0
), released AS (
    (FROM monthly_journal LIMIT 0)
    UNION ALL BY NAME
    SELECT
        w.*, c.report_month,
        strftime(i_order_creation_time, '%Y%m') AS month_order,
        strftime(i_fund_release_date, '%Y%m') AS month_income,
        i.* EXCLUDE (
            folder_id, order_number, i_row_index, i_submission_number, i_buyer_username,
            i_voucher_code, i_buyer_payment_method, i_courier_service, i_courier_name,
            i_unnamed_column_33
        )
    FROM carry_months AS c
    SEMI JOIN (FROM monthly_journal WHERE contains(lower(w_description), 'penarikan dana'))
        USING (folder_id, report_month)
    JOIN waiting AS w ON w.folder_id = c.folder_id AND list_contains(release_months, w.month_wallet)
    LEFT JOIN journal_income AS i ON i.folder_id = w.folder_id AND i.order_number = w.order_number
)
SELECT 'wallet' AS basis, * FROM released
UNION ALL
SELECT 'income', * FROM released WHERE wp_described_as_income = 1 AND month_income IS NOT NULL
