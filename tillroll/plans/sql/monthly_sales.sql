SELECT date_trunc('month', purchased_at)::TIMESTAMP AS month, sum(price)::DECIMAL(22,2) AS total_sales
FROM shop_orders JOIN shop_items USING (order_id)
WHERE purchased_at IS NOT NULL
GROUP BY ALL
ORDER BY month
