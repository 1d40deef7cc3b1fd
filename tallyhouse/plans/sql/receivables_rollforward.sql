-- uses: monthly_journal payout_lines
WITH flows AS (
    SELECT
        folder_id, report_month,
        coalesce(-sum(value_total) FILTER (sort_index = 10), 0) AS opened,
        coalesce(sum(value_total) FILTER (sort_index = 11), 0) AS cleared
    FROM (SELECT DISTINCT folder_id, report_month FROM monthly_journal)
    LEFT JOIN payout_lines USING (folder_id, report_month)
    GROUP BY ALL
)
SELECT
    folder_id, report_month,
    coalesce(sum(opened - cleared) OVER (
        PARTITION BY folder_id ORDER BY report_month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS opening_balance,
    opened, cleared,
    opening_balance + opened - cleared AS closing_balance
FROM flows
