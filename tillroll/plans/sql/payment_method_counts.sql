SELECT method, count(*) AS payment_count
FROM shop_orders JOIN shop_payments USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY method
ORDER BY payment_count DESC, method NULLS LAST
