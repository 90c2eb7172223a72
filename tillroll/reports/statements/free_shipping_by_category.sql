-- Where known sellers give shipping away.
SELECT label AS "Category",
       count(*) FILTER (WHERE freight = 0) AS n_free,
       round(100.0 * count(*) FILTER (WHERE freight = 0) / count(*), 2) AS free_percent
FROM shop_items
JOIN shop_products USING (product_id)
JOIN shop_category_labels USING (category)
WHERE seller_id IN (SELECT seller_id FROM shop_sellers)
GROUP BY label
ORDER BY free_percent DESC;
