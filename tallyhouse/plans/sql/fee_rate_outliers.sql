WITH fees AS (
    SELECT
        folder_id, order_number,
        sum(list_sum([
            original_product_price, total_product_discount, buyer_refund_amount,
            seller_borne_voucher_discount
        ])) AS fee_base,
        -sum(administration_fee) AS fee
    FROM income_released
    WHERE length(order_number) > 1
    GROUP BY folder_id, order_number
), rates AS (
    SELECT *, least(
        (fee * 1000000)::HUGEINT // (fee_base * 100)::HUGEINT, 9223372036854775807
    )::BIGINT AS rate_bp
    FROM fees
    WHERE fee_base > 0 AND fee > 0
), medians AS (
    SELECT folder_id, list(rate_bp ORDER BY rate_bp)[(count(*) + 1) // 2] AS median_bp
    FROM rates
    GROUP BY folder_id
)
SELECT * FROM rates JOIN medians USING (folder_id) WHERE rate_bp > 1.5 * median_bp
