-- Card payments per state, however the method is capitalised.
SELECT state, count(*) AS n_payments, sum(amount) AS takings
FROM shop_payments
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
WHERE method ILIKE '%card'
GROUP BY state
ORDER BY takings DESC;
