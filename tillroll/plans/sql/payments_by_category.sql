WITH categories AS (
    SELECT product_id, min(category) AS category FROM shop_products GROUP BY product_id
), shares AS (
    SELECT order_id, category, price::DOUBLE / sum(price) OVER (PARTITION BY order_id)::DOUBLE AS share
    FROM shop_items LEFT JOIN categories USING (product_id)
    WHERE price > 0
)
SELECT category, method, fsum(amount::DOUBLE * coalesce(share, 1)) AS paid
FROM shop_payments LEFT JOIN shares USING (order_id)
WHERE amount IS NOT NULL
GROUP BY category, method
