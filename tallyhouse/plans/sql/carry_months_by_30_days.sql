-- uses: store_months wallet_month_activity
WITH stepped AS (
    SELECT *, [
        strftime(strptime(report_month, '%Y%m') - to_days(30 * step::INT), '%Y%m')
        FOR step IN range(1, 13)
    ] AS in_reach
    FROM store_months
), streaks AS (
    SELECT m.*, coalesce((
        SELECT list(a.month_wallet ORDER BY a.month_wallet)
        FROM wallet_month_activity AS a
        WHERE a.folder_id = m.folder_id
            AND list_contains(m.in_reach, a.month_wallet)
            AND NOT EXISTS (
                FROM wallet_month_activity AS b
                WHERE b.folder_id = m.folder_id AND b.withdrawals > 0
                    AND b.month_wallet >= a.month_wallet
                    AND list_contains(m.in_reach, b.month_wallet)
            )
    ), []) AS streak_months
    FROM stepped AS m
)
SELECT
    folder_id, report_month, streak_months,
    strftime(strptime(streak_months[1], '%Y%m') - INTERVAL 1 MONTH, '%Y%m') AS edge_month,
    CASE WHEN edge_month IS NULL THEN [report_month]
        ELSE [edge_month] || streak_months || [report_month] END AS collect_months,
    CASE WHEN edge_month IS NULL THEN [previous_month]
        ELSE [edge_month] || streak_months END AS release_months
FROM streaks
