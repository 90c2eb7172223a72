SELECT price
FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'delivered'
