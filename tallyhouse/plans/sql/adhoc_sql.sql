-- uses: classified_lines
SELECT
    report_month, province, category_3 AS account,
    count(*) AS line_count,
    sum(value_total) AS value_total
FROM classified_lines
JOIN (SELECT folder_id, order_number, min(province) AS province FROM order_lines GROUP BY ALL)
    USING (folder_id, order_number)
WHERE category_4 = 'Expense' AND length(order_number) > 1
GROUP BY ALL
