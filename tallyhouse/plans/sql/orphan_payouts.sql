-- uses: order_totals
WITH orphans AS (
    SELECT folder_id, order_number, count(*) AS payouts,
        coalesce(sum(total_income), 0) AS income_total
    FROM income_released ANTI JOIN order_totals USING (folder_id, order_number)
    WHERE length(order_number) > 1
    GROUP BY ALL
)
SELECT
    folder_id, order_number,
    CASE
        WHEN EXISTS (
            FROM order_lines AS l
            WHERE l.folder_id = o.folder_id AND l.order_number = o.order_number
        ) THEN 'invalid_order'
        WHEN EXISTS (
            FROM order_lines AS l
            WHERE l.folder_id = o.folder_id
                AND trim(upper(l.order_number), ' ') = trim(upper(o.order_number), ' ')
        ) THEN 'spelling'
        WHEN EXISTS (
            FROM order_lines AS l
            WHERE l.folder_id <> o.folder_id AND l.order_number = o.order_number
        ) THEN 'other_store'
        ELSE 'unknown'
    END AS reason,
    payouts, income_total
FROM orphans AS o
