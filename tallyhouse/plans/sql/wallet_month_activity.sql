-- uses: movements
SELECT
    folder_id, month_wallet,
    count(*) AS movements,
    count(*) FILTER (is_withdrawal) AS withdrawals,
    CASE WHEN bool_or(is_withdrawal) THEN 'Yes' ELSE 'No' END AS penarikan_dana_flag
FROM movements
WHERE transaction_date IS NOT NULL
GROUP BY folder_id, month_wallet
