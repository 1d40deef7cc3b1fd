-- uses: report_lines journal_dashboard
WITH reported AS (
    SELECT
        folder_id, report_month, category_3,
        sum(value_total) AS report_total,
        count(*) - count(
            month_order || month_income || month_wallet
            || store_id || country || currency || platform || store
        ) AS dropped_lines
    FROM report_lines
    GROUP BY ALL
), shown AS (
    SELECT folder_id, report_month, category_3, sum(value_total) AS shown_total
    FROM journal_dashboard
    GROUP BY ALL
)
SELECT
    folder_id, report_month, category_3, report_total,
    coalesce(shown_total, 0) AS dashboard_total,
    dropped_lines,
    report_total - dashboard_total AS difference
FROM reported LEFT JOIN shown USING (folder_id, report_month, category_3)
