-- uses: wallet_lines
SELECT folder_id, report_month, order_number, sort_index, category_1, COLUMNS('^value_')
FROM wallet_lines
