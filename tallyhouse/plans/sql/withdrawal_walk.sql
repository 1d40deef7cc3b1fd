-- Walks back through each month from its last withdrawal.
-- uses: movements dedupe_withdrawals
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY folder_id, month_wallet ORDER BY transaction_date DESC, txn_seq DESC
    ) AS n
    FROM movements SEMI JOIN dedupe_withdrawals USING (txn_seq)
), cutoffs AS (
    SELECT folder_id, month_wallet, n AS cut, txn_seq AS cutoff_txn_seq,
        ending_balance AS cutoff_balance
    FROM numbered
    WHERE is_withdrawal
    QUALIFY n = min(n) OVER (PARTITION BY folder_id, month_wallet)
), summed AS (
    SELECT *,
        sum(amount) FILTER (n > cut) OVER going_back AS so_far,
        count(*) FILTER (n > cut AND amount IS NULL) OVER going_back AS unknown
    FROM numbered LEFT JOIN cutoffs USING (folder_id, month_wallet)
    WINDOW going_back AS (PARTITION BY folder_id, month_wallet ORDER BY n)
)
SELECT *,
    min(n) FILTER (cutoff_balance > 0 AND so_far = cutoff_balance AND unknown = 0)
        OVER (PARTITION BY folder_id, month_wallet) AS stop,
    CASE WHEN cut IS NULL OR n < cut OR (n > cut AND n <= stop) THEN 0 ELSE 1 END
        AS wp_has_been_withdrawn
FROM summed
