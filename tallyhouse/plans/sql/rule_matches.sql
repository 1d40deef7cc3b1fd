-- Every movement with every rule whose words all occur in its description.
SELECT
    txn_seq, amount, rule_no, simple_label,
    coalesce(english_label, simple_label) AS english_label,
    coalesce(database_label, simple_label) AS database_label,
    contains(lower(description), phrase) AS is_strict,
    rule_no = min(rule_no) OVER (PARTITION BY txn_seq) AS wins,
    rule_no = min(rule_no) FILTER (contains(lower(description), phrase)) OVER (PARTITION BY txn_seq)
        AS wins_strictly
FROM wallet_ledger
JOIN (SELECT *, regexp_extract_all(phrase, '\S+') AS words FROM wallet_rules)
    ON len(list_filter(words, lambda word: contains(lower(description), word))) = len(words)
WHERE description IS NOT NULL
