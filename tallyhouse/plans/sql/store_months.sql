-- uses: store_dimension
SELECT
    folder_id,
    strftime(first_day, '%Y%m') AS report_month,
    strftime(first_day - INTERVAL 1 MONTH, '%Y%m') AS previous_month,
    strftime(first_day - INTERVAL 12 MONTH, '%Y%m') AS oldest_month
FROM (
    SELECT folder_id,
        unnest(generate_series(DATE '2023-12-01', DATE '2025-04-01', INTERVAL 1 MONTH)) AS first_day
    FROM store_dimension
)
