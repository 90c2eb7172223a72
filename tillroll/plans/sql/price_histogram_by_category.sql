WITH prices AS (
    SELECT category, price::DOUBLE AS price
    FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'delivered' AND price IS NOT NULL
), spans AS (
    SELECT category, if(min(price) = max(price), 0.5, 0) AS margin, min(price) - margin AS lo, max(price) + margin AS hi
    FROM prices
    GROUP BY category
), bins AS (
    SELECT category, bin::INTEGER AS bin, bin * ((hi - lo) / 50) + lo AS lower_edge,
           if(bin = 49, hi, (bin + 1) * ((hi - lo) / 50) + lo) AS upper_edge
    FROM (SELECT category, lo, hi, unnest(range(50)) AS bin FROM spans)
)
SELECT bins.category, bin, lower_edge, upper_edge, count(price) AS n_items
FROM bins
LEFT JOIN prices ON prices.category IS NOT DISTINCT FROM bins.category
    AND price >= lower_edge AND price < if(bin = 49, 'infinity'::DOUBLE, upper_edge)
GROUP BY ALL
