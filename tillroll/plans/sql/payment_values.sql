SELECT amount
FROM shop_payments JOIN shop_orders USING (order_id)
WHERE amount IS NOT NULL
