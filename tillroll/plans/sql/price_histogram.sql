WITH prices AS (
    SELECT price::DOUBLE AS price
    FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'delivered' AND price IS NOT NULL
), span AS (
    SELECT if(min(price) = max(price), 0.5, 0) AS margin, min(price) - margin AS lo, max(price) + margin AS hi
    FROM prices
    HAVING count(*) > 0
), bins AS (
    SELECT bin::INTEGER AS bin, bin * ((hi - lo) / 50) + lo AS lower_edge,
           if(bin = 49, hi, (bin + 1) * ((hi - lo) / 50) + lo) AS upper_edge
    FROM (SELECT lo, hi, unnest(range(50)) AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(price) AS n_items, upper_edge > 0 AND lower_edge < 500 AS in_range
FROM bins LEFT JOIN prices ON price >= lower_edge AND price < if(bin = 49, 'infinity'::DOUBLE, upper_edge)
GROUP BY bin, lower_edge, upper_edge
ORDER BY bin
