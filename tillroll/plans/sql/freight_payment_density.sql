SELECT floor(freight / 5)::BIGINT * 5 AS freight_from, floor(amount / 50)::BIGINT * 50 AS amount_from,
       count(*) AS n_pairs, count(DISTINCT order_id) AS n_orders
FROM shop_items JOIN shop_payments USING (order_id) JOIN shop_orders USING (order_id)
WHERE freight IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
