WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM (SELECT DISTINCT order_id, product_id FROM shop_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       a.popularity AS orders_a, b.popularity AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.popularity * b.popularity) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.popularity, b.popularity
HAVING count(*) >= 2
