-- uses: rule_matches
SELECT
    rule_no,
    count(*) FILTER (is_strict) AS strict_matches,
    count(*) FILTER (wins_strictly) AS strict_wins,
    count(txn_seq) AS flexible_matches,
    count(*) FILTER (wins) AS flexible_wins,
    coalesce(sum(amount) FILTER (wins), 0) AS won_amount,
    flexible_matches > 0 AND flexible_wins = 0 AS shadowed
FROM wallet_rules LEFT JOIN rule_matches USING (rule_no)
GROUP BY rule_no
