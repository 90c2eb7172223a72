WITH sold AS (
    SELECT order_id, strftime(purchased_at, '%Y-%m') AS month, state, label AS category_name, price
    FROM shop_items
    JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id)
    JOIN shop_category_labels USING (category)
)
SELECT grouping(month, state, category_name)::INTEGER AS level, month, state, category_name, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders, sum(price)::DECIMAL(22,2) AS total_sales
FROM sold
GROUP BY CUBE (month, state, category_name)
HAVING count(*) > 0
