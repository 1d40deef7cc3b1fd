-- uses: rule_matches
SELECT txn_seq, rule_no, coalesce(simple_label, description) AS label
FROM wallet_ledger LEFT JOIN (FROM rule_matches WHERE wins_strictly) USING (txn_seq)
