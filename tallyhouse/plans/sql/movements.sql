-- The ledger with its month, and whether a row is a withdrawal or an order's credit.
SELECT
    *,
    strftime(transaction_date, '%Y%m') AS month_wallet,
    coalesce(contains(lower(description), 'penarikan dana'), false) AS is_withdrawal,
    coalesce(
        contains(lower(description), 'penghasilan dari pesanan')
        OR contains(lower(description), 'kompensasi kehilangan'),
        false
    ) AS is_credit
FROM wallet_ledger
