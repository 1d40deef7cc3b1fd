SELECT
    txn_seq, folder_id, transaction_date,
    lag(txn_seq) OVER history AS previous_txn_seq,
    ending_balance,
    (lag(ending_balance) OVER history)::DECIMAL(38, 2) + amount AS expected_balance,
    ending_balance - expected_balance AS gap
FROM wallet_ledger
WHERE transaction_date IS NOT NULL
WINDOW history AS (PARTITION BY folder_id ORDER BY transaction_date, txn_seq)
QUALIFY gap <> 0
