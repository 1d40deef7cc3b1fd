-- Lines from wallet movements, each with all columns of the row that it is posted from.
-- uses: monthly_journal released_pending wallet_taxonomy
WITH journal_rows AS (
    SELECT *, false AS carried FROM monthly_journal WHERE wp_has_been_withdrawn = 1
    UNION ALL SELECT * EXCLUDE (basis), true FROM released_pending WHERE basis = 'wallet'
), described AS (
    SELECT DISTINCT description AS w_description, simple_label
    FROM wallet_ledger JOIN wallet_taxonomy USING (txn_seq)
)
SELECT
    journal_rows.* EXCLUDE (carried),
    if(carried, 0, w_amount)::DECIMAL(38, 2) AS value_withdrawn,
    if(carried, w_amount, 0)::DECIMAL(38, 2) AS value_pending,
    w_amount::DECIMAL(38, 2) AS value_total,
    greatest(value_total, 0) AS value_debit,
    least(value_total, 0) AS value_credit,
    if(carried, 'Previous Month - ', '') || simple_label || ' (W)' AS category_1,
    if(carried, 19, 9) AS sort_index
FROM journal_rows JOIN described USING (w_description)
WHERE w_amount <> 0 AND simple_label <> 'Penghasilan Dari Pesanan'
