-- uses: wallet_taxonomy
SELECT
    coalesce(array_to_string(list_filter(
        string_split(lower(description), ' '),
        lambda piece: piece <> '' AND NOT regexp_matches(piece, '[0-9]')
    ), ' '), '') AS wording,
    count(*) AS movements,
    count(DISTINCT folder_id) AS store_count,
    coalesce(sum(amount), 0) AS amount_total,
    min(transaction_date) AS first_seen,
    max(transaction_date) AS last_seen
FROM wallet_ledger JOIN wallet_taxonomy USING (txn_seq)
WHERE description IS NOT NULL AND rule_no IS NULL
GROUP BY ALL
