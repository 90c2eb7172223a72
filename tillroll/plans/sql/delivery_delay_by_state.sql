-- The mean is rounded in whole numbers; a hundredth of a day is 864,000,000 microseconds.
WITH states AS (
    SELECT state, sum(epoch_us(delivered_at) - epoch_us(promised_at)) AS micros,
           count(promised_at)::HUGEINT * 864000000 AS unit
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE delivered_at IS NOT NULL
    GROUP BY state
    HAVING count(order_id) >= 50
)
SELECT state,
       ((sign(micros) * ((2 * abs(micros) + unit) // (2 * unit)))::BIGINT * 0.01)::DECIMAL(12,2) AS avg_delay_days
FROM states
ORDER BY avg_delay_days DESC NULLS FIRST, state NULLS LAST
