-- uses: monthly_journal collected_receivables released_pending
WITH posted_rows AS (
    SELECT * FROM monthly_journal WHERE sheet_wp = 1
    UNION ALL SELECT * FROM collected_receivables
    UNION ALL SELECT * EXCLUDE (basis) FROM released_pending WHERE basis = 'income'
), events AS (
    SELECT folder_id, order_number, fund_release_date, total_income, 0 AS posted
    FROM income_released
    UNION ALL SELECT folder_id, order_number, i_fund_release_date, i_total_income, 1
    FROM posted_rows
), compared AS (
    SELECT *, sum(2 * posted - 1) OVER payout AS surplus
    FROM events
    WHERE length(order_number) > 1
        AND strftime(fund_release_date, '%Y%m') BETWEEN '202312' AND '202504'
    WINDOW payout AS (PARTITION BY folder_id, order_number, fund_release_date, total_income)
)
SELECT
    folder_id, order_number,
    count(*) FILTER (posted = 0) AS payouts,
    count(*) FILTER (posted = 1) AS postings,
    coalesce(sum(total_income) FILTER (posted = 0), 0) AS released_total,
    coalesce(sum(total_income) FILTER (posted = 1), 0) AS posted_total,
    CASE
        WHEN postings = 0 THEN 'not_posted'
        WHEN max(surplus) <= 0 THEN 'partly_posted'
        WHEN min(surplus) >= 0 THEN 'posted_again'
        ELSE 'partly_posted_and_again'
    END AS problem
FROM compared
GROUP BY folder_id, order_number
HAVING bool_or(surplus <> 0)
