WITH sold AS (
    SELECT strftime(purchased_at, '%Y-%m') AS month, state, product_id, sum(price)::DECIMAL(22,2) AS revenue,
           count(*) AS n_items
    FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE purchased_at IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT month, state,
       row_number() OVER (PARTITION BY month, state ORDER BY revenue DESC, product_id)::INTEGER AS product_rank,
       product_id, revenue, n_items
FROM sold
QUALIFY product_rank <= 5
