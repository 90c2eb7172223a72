SELECT label AS category_name, sum(price)::DECIMAL(22,2) AS total_revenue
FROM shop_items JOIN shop_products USING (product_id) JOIN shop_category_labels USING (category)
GROUP BY label
ORDER BY total_revenue DESC NULLS FIRST, category_name NULLS LAST
LIMIT 10
