WITH known_orders AS (
    SELECT order_id, coalesce(bool_or(status = 'canceled'), false) AS canceled FROM shop_orders GROUP BY order_id
), labelled AS (
    SELECT DISTINCT product_id, label
    FROM shop_products JOIN shop_category_labels USING (category)
    WHERE label IS NOT NULL
)
SELECT label AS category_name, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (canceled) AS n_canceled, n_canceled / n_orders * 100 AS canceled_percent,
       coalesce(sum(price) FILTER (canceled), 0)::DECIMAL(22,2) AS lost_revenue
FROM shop_items JOIN known_orders USING (order_id) JOIN labelled USING (product_id)
GROUP BY label
