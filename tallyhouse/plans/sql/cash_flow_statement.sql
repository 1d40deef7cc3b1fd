-- uses: dedupe_withdrawals
WITH movements AS (
    SELECT *, strftime(transaction_date, '%Y%m') AS month_wallet,
        CASE
            WHEN contains(lower(description), 'penarikan dana') THEN 'withdrawal'
            WHEN contains(lower(description), 'penghasilan dari pesanan')
                OR contains(lower(description), 'kompensasi kehilangan') THEN 'order'
            WHEN amount > 0 THEN 'in'
            ELSE 'out'
        END AS flow
    FROM dedupe_withdrawals
), months AS (
    SELECT folder_id, month_wallet,
        coalesce(sum(amount) FILTER (flow = 'order'), 0) AS order_income,
        coalesce(sum(amount) FILTER (flow = 'in'), 0) AS other_in,
        coalesce(sum(amount) FILTER (flow = 'out'), 0) AS other_out,
        coalesce(sum(amount) FILTER (flow = 'withdrawal'), 0) AS withdrawals
    FROM movements
    GROUP BY ALL
), closed AS (
    SELECT *, (
        SELECT ending_balance FROM movements
        WHERE movements.folder_id = months.folder_id
            AND movements.month_wallet <= months.month_wallet AND ending_balance IS NOT NULL
        ORDER BY transaction_date DESC, txn_seq DESC LIMIT 1
    ) AS closing_balance
    FROM months
)
SELECT
    folder_id, month_wallet,
    lag(closing_balance) OVER (PARTITION BY folder_id ORDER BY month_wallet) AS opening_balance,
    order_income, other_in, other_out, withdrawals, closing_balance,
    closing_balance - (opening_balance + order_income + other_in + other_out + withdrawals)
        AS unexplained
FROM closed
