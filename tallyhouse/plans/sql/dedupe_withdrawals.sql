SELECT *
FROM wallet_ledger
WHERE transaction_date IS NOT NULL
QUALIFY transaction_type IS DISTINCT FROM 'Penarikan Dana' OR row_number() OVER (
    PARTITION BY folder_id, transaction_date::DATE, amount ORDER BY transaction_date, txn_seq
) = 1
