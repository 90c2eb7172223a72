WITH baskets AS (
    SELECT count(*) AS product_count, sum(price)::DECIMAL(22,2) AS value
    FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'delivered'
    GROUP BY order_id
)
SELECT product_count, count(*) AS n_orders, min(value) AS min_value, quantile_cont(value::DOUBLE, 0.25) AS q1_value,
       quantile_cont(value::DOUBLE, 0.5) AS median_value, quantile_cont(value::DOUBLE, 0.75) AS q3_value,
       max(value) AS max_value
FROM baskets
WHERE value IS NOT NULL
GROUP BY product_count
