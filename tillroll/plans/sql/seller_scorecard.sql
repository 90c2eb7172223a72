-- The mean freight is rounded in whole cents.
WITH known_orders AS (
    SELECT order_id, bool_or(status = 'canceled') AS canceled, bool_or(delivered_at > promised_at) AS late
    FROM shop_orders
    GROUP BY order_id
), sold AS (
    SELECT * FROM shop_items JOIN known_orders USING (order_id)
), scores AS (
    SELECT seller_id, count(order_id) AS n_items, count(DISTINCT order_id) AS n_orders,
           coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue, (sum(freight) * 100)::HUGEINT AS cents,
           count(freight) AS n, count(DISTINCT order_id) FILTER (canceled) AS n_canceled,
           count(DISTINCT order_id) FILTER (late) AS n_late
    FROM (SELECT DISTINCT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL) LEFT JOIN sold USING (seller_id)
    GROUP BY seller_id
)
SELECT seller_id, n_items, n_orders, revenue,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(12,2) AS avg_freight,
       n_canceled, n_late
FROM scores
