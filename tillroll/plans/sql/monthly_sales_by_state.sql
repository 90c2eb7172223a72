SELECT strftime(purchased_at, '%Y-%m') AS month, state, sum(price)::DECIMAL(22,2) AS total_sales
FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_customers USING (customer_id)
WHERE purchased_at IS NOT NULL
GROUP BY ALL
ORDER BY month, total_sales DESC NULLS FIRST, state NULLS LAST
