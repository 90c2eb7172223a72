-- The mean is rounded in whole cents.
WITH per_month AS (
    SELECT date_trunc('month', purchased_at)::TIMESTAMP AS month, (sum(freight) * 100)::HUGEINT AS cents,
           count(freight) AS n
    FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_sellers USING (seller_id)
    WHERE status = 'delivered'
    GROUP BY ALL
)
SELECT month, ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(12,2) AS avg_shipping_cost
FROM per_month
ORDER BY month NULLS LAST
