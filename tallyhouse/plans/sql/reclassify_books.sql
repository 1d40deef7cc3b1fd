-- The accounts before and after posting every wallet movement again, with three rules put first.
-- uses: classified_lines monthly_journal released_pending wallet_taxonomy
WITH new_rules(place, phrase, label) AS (
    VALUES (1, 'penarikan ditolak', 'Penarikan Ditolak'),
        (2, 'komisi mitra promosi', 'Saldo Iklan'),
        (3, 'langganan alat toko', 'Langganan')
), described AS (
    SELECT description AS w_description, simple_label AS old_label,
        coalesce(arg_min(label, place), simple_label) AS new_label
    FROM wallet_ledger
    JOIN wallet_taxonomy USING (txn_seq)
    LEFT JOIN new_rules ON list_bool_and(
        list_transform(split(phrase, ' '), lambda word: contains(lower(description), word))
    )
    GROUP BY description, simple_label
), movements AS (
    FROM (
        SELECT *, false AS carried FROM monthly_journal WHERE wp_has_been_withdrawn = 1
        UNION ALL SELECT * EXCLUDE (basis), true FROM released_pending WHERE basis = 'wallet'
    )
    JOIN described USING (w_description)
    WHERE w_amount <> 0
), lines AS (
    SELECT folder_id, report_month, category_1, category_3, value_total,
        true AS was, sort_index NOT IN (9, 19) AS is_now
    FROM classified_lines
    UNION ALL
    SELECT folder_id, report_month,
        if(carried, 'Previous Month - ', '') || new_label || ' (W)' AS category,
        CASE
            WHEN category IN ('Saldo Iklan (W)', 'Previous Month - Saldo Iklan (W)')
                THEN 'Saldo Iklan'
            WHEN category = 'Penarikan Dana (W)' THEN 'Penarikan Dana'
            WHEN w_amount > 0 THEN 'Other Wallet Income'
            ELSE 'Other Wallet Expense'
        END,
        w_amount, false, true
    FROM movements
    WHERE new_label <> 'Penghasilan Dari Pesanan'
), changed AS (
    SELECT DISTINCT folder_id, report_month, true AS relabelled
    FROM movements
    WHERE new_label <> old_label
)
SELECT
    folder_id, report_month, category_1, category_3,
    relabelled IS NOT NULL AS restated,
    count(*) FILTER (was) AS lines_before,
    count(*) FILTER (is_now) AS lines_after,
    coalesce(sum(value_total) FILTER (was), 0) AS total_before,
    coalesce(sum(value_total) FILTER (is_now), 0) AS total_after
FROM lines LEFT JOIN changed USING (folder_id, report_month)
GROUP BY ALL
