WITH arrivals AS (
    SELECT order_id, max(delivered_at)::DATE AS day, max(delivered_at) > max(promised_at) AS late
    FROM shop_orders
    GROUP BY order_id
), deliveries AS (
    SELECT DISTINCT seller_id, order_id, day, late
    FROM shop_items JOIN arrivals USING (order_id)
    WHERE seller_id IS NOT NULL AND late IS NOT NULL
)
SELECT DISTINCT seller_id, day, count(*) OVER w AS n_deliveries, count(*) FILTER (late) OVER w AS n_late,
       n_late / n_deliveries * 100 AS late_percent
FROM deliveries
WINDOW w AS (PARTITION BY seller_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
