-- uses: wallet_taxonomy
SELECT
    folder_id,
    transaction_date::DATE AS wallet_day,
    if(rule_no IS NULL, 'uncategorized', database_label) AS category,
    count(*) AS movements,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS money_in,
    coalesce(sum(amount) FILTER (amount < 0), 0) AS money_out
FROM wallet_ledger JOIN wallet_taxonomy USING (txn_seq)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
