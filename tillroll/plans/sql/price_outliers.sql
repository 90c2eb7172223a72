WITH products AS (
    SELECT product_id, list(price ORDER BY price) AS prices, count(*) AS n
    FROM shop_items
    WHERE price IS NOT NULL
    GROUP BY product_id
    HAVING n >= 5
), medians AS (
    SELECT product_id, ((prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5)::DECIMAL(13,3) AS median_price FROM products
)
SELECT order_id, product_id, seller_id, price, median_price, if(price > 3 * median_price, 'high', 'low') AS finding
FROM shop_items JOIN medians USING (product_id)
WHERE median_price > 0 AND (price > 3 * median_price OR 3 * price < median_price)
