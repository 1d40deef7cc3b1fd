-- uses: store_months wallet_month_activity
WITH streaks AS (
    SELECT m.*, coalesce((
        SELECT list(a.month_wallet ORDER BY a.month_wallet)
        FROM wallet_month_activity AS a
        WHERE a.folder_id = m.folder_id
            AND a.month_wallet BETWEEN m.oldest_month AND m.previous_month
            AND NOT EXISTS (
                FROM wallet_month_activity AS b
                WHERE b.folder_id = m.folder_id AND b.withdrawals > 0
                    AND b.month_wallet BETWEEN a.month_wallet AND m.previous_month
            )
    ), []) AS streak_months
    FROM store_months AS m
)
SELECT
    folder_id, report_month, streak_months,
    strftime(strptime(streak_months[1], '%Y%m') - INTERVAL 1 MONTH, '%Y%m') AS edge_month,
    CASE WHEN edge_month IS NULL THEN [report_month]
        ELSE [edge_month] || streak_months || [report_month] END AS collect_months,
    CASE WHEN edge_month IS NULL THEN [previous_month]
        ELSE [edge_month] || streak_months END AS release_months
FROM streaks
