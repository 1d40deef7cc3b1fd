-- uses: classified_lines
SELECT
    folder_id, report_month, category_1, category_2, category_3, category_4,
    count(*) AS line_count,
    sum(value_total) AS value_total
FROM classified_lines
GROUP BY ALL
