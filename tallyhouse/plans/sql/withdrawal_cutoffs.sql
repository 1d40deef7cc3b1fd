-- uses: withdrawal_walk
SELECT
    folder_id, month_wallet, cutoff_txn_seq, cutoff_balance,
    CASE
        WHEN cut IS NULL THEN 'none'
        WHEN coalesce(cutoff_balance, 0) <= 0 THEN 'full'
        WHEN stop IS NOT NULL THEN 'partial'
        ELSE 'unmatched'
    END AS outcome,
    count(*) FILTER (wp_has_been_withdrawn = 1) AS withdrawn_rows,
    count(*) FILTER (wp_has_been_withdrawn = 0) AS pending_rows,
    coalesce(sum(amount) FILTER (wp_has_been_withdrawn = 0), 0) AS pending_amount
FROM withdrawal_walk
GROUP BY ALL
