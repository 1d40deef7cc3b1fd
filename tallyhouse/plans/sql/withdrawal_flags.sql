-- uses: withdrawal_walk
SELECT txn_seq, folder_id, month_wallet, transaction_date, amount, wp_has_been_withdrawn
FROM withdrawal_walk
