SELECT label AS category_name, count(*) AS canceled_orders
FROM shop_orders
JOIN shop_items USING (order_id)
JOIN shop_products USING (product_id)
JOIN shop_category_labels USING (category)
WHERE status = 'canceled'
GROUP BY label
ORDER BY canceled_orders DESC, category_name NULLS LAST
LIMIT 10
