-- uses: movements
WITH counted AS (
    SELECT *, count(*) FILTER (is_withdrawal) OVER (
        PARTITION BY folder_id ORDER BY transaction_date DESC, txn_seq DESC
    ) AS withdrawals_since
    FROM movements
    WHERE transaction_date IS NOT NULL
)
SELECT
    folder_id,
    max(txn_seq) FILTER (is_withdrawal AND withdrawals_since = 1) AS withdrawal_txn_seq,
    max(transaction_date) FILTER (is_withdrawal) AS withdrawn_at,
    count(*) FILTER (withdrawals_since = 0) AS pending_rows,
    coalesce(sum(amount) FILTER (withdrawals_since = 0), 0) AS pending_amount
FROM counted
GROUP BY folder_id
