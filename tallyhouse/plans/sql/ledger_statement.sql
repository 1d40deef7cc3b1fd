SELECT
    txn_seq, folder_id,
    row_number() OVER (PARTITION BY folder_id ORDER BY transaction_date DESC, txn_seq DESC)
        AS line_no,
    transaction_date, description, amount,
    sum(coalesce(amount, 0)) OVER (PARTITION BY folder_id ORDER BY transaction_date, txn_seq)
        AS running_total
FROM wallet_ledger
WHERE transaction_date IS NOT NULL
