SELECT freight, amount
FROM shop_items JOIN shop_payments USING (order_id) JOIN shop_orders USING (order_id)
WHERE freight IS NOT NULL AND amount IS NOT NULL
