SELECT count(*) AS product_count, sum(price)::DECIMAL(22,2) AS total_order_value
FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'delivered'
GROUP BY order_id
