-- uses: report_lines
SELECT COLUMNS(lambda name:
    NOT starts_with(name, 'i_')
    OR name IN ('i_order_creation_time', 'i_fund_release_date', 'i_total_income')
)
FROM report_lines
