WITH cohorts AS (
    SELECT
        folder_id,
        strftime(order_creation_time, '%Y%m') AS month_order,
        datediff('month', order_creation_time, fund_release_date)::INT AS months_later,
        count(*) AS payouts,
        coalesce(sum(total_income), 0) AS released
    FROM income_released
    WHERE length(order_number) > 1 AND months_later IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(released) OVER (PARTITION BY folder_id, month_order ORDER BY months_later)
        AS released_so_far,
    months_later > 12 AS beyond_lookback
FROM cohorts
