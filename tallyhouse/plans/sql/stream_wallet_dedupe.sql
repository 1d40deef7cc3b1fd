SELECT DISTINCT * EXCLUDE (txn_seq) FROM wallet_ledger
