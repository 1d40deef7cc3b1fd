-- uses: rule_matches
SELECT
    txn_seq, rule_no,
    coalesce(simple_label, description) AS simple_label,
    coalesce(english_label, description) AS english_label,
    coalesce(database_label, description) AS database_label
FROM wallet_ledger LEFT JOIN (FROM rule_matches WHERE wins) USING (txn_seq)
