-- uses: movements dedupe_withdrawals
WITH stretches AS (
    SELECT *,
        sum(abs(amount)) OVER (
            PARTITION BY folder_id, sign(amount) ORDER BY transaction_date, txn_seq
        ) AS ends,
        ends - abs(amount) AS begins
    FROM movements SEMI JOIN dedupe_withdrawals USING (txn_seq)
    WHERE amount <> 0
)
SELECT
    credit.txn_seq AS credit_txn_seq,
    debit.txn_seq AS debit_txn_seq,
    credit.folder_id,
    credit.order_number,
    least(credit.ends, debit.ends) - greatest(credit.begins, debit.begins) AS allocated,
    debit.is_withdrawal
FROM stretches AS credit
JOIN stretches AS debit
    ON credit.folder_id = debit.folder_id
    AND credit.begins < debit.ends AND debit.begins < credit.ends
WHERE credit.amount > 0 AND debit.amount < 0
