-- uses: payout_lines
SELECT folder_id, report_month, order_number, sort_index, category_1, COLUMNS('^value_')
FROM payout_lines
WHERE sort_index BETWEEN 11 AND 18
