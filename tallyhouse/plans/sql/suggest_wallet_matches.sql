-- uses: movements
WITH credits AS (
    SELECT * FROM movements
    ANTI JOIN (FROM income_released WHERE length(order_number) > 1) USING (folder_id, order_number)
    WHERE is_credit
), payouts AS (
    SELECT *, row_number() OVER () AS payout_no FROM income_released
    ANTI JOIN (FROM movements WHERE is_credit AND length(order_number) > 1)
        USING (folder_id, order_number)
)
SELECT
    txn_seq, c.folder_id, amount, transaction_date,
    c.order_number AS credit_order_number,
    p.order_number AS payout_order_number,
    fund_release_date
FROM credits AS c
JOIN payouts AS p
    ON c.folder_id = p.folder_id AND amount = total_income
    AND transaction_date BETWEEN fund_release_date AND fund_release_date + INTERVAL 72 HOUR
QUALIFY count(*) OVER (PARTITION BY txn_seq) = 1 AND count(*) OVER (PARTITION BY payout_no) = 1
