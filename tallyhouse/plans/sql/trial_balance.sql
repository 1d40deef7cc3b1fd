-- uses: classified_lines
SELECT
    folder_id, report_month,
    count(*) AS line_count,
    sum(value_debit) AS debit_total,
    sum(value_credit) AS credit_total,
    sum(value_withdrawn) AS withdrawn_total,
    sum(value_pending) AS pending_total,
    sum(value_total) AS imbalance,
    imbalance = 0 AS balanced
FROM classified_lines
GROUP BY folder_id, report_month
