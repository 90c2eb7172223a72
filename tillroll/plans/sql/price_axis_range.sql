-- Each step holds the range, count, sum and sum of squares of a category's remaining prices, in cents.
WITH RECURSIVE prices AS (
    SELECT category, (price * 100)::HUGEINT AS x, count(*) AS w
    FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'delivered' AND price IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT category, 0 AS trims, min(x) AS lo, max(x) AS hi, sum(w) AS n, sum(w * x) AS s, sum(w * x * x) AS q
    FROM prices
    GROUP BY category
    UNION ALL
    SELECT steps.category, trims + 1, min(x), max(x), sum(w), sum(w * x), sum(w * x * x)
    FROM steps JOIN prices ON prices.category IS NOT DISTINCT FROM steps.category
    WHERE x BETWEEN lo AND hi AND (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)
    GROUP BY steps.category, trims, n
    HAVING sum(w) < n
)
SELECT category, max(n)::BIGINT AS n_items, min(n)::BIGINT AS n_kept,
       (max(lo)::BIGINT * 0.01)::DECIMAL(12,2) AS axis_min, (min(hi)::BIGINT * 0.01)::DECIMAL(12,2) AS axis_max,
       arg_max(s / n, trims) / 100 AS kept_mean, max(trims) AS n_rounds
FROM steps
GROUP BY category
