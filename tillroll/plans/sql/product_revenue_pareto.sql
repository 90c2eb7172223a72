WITH revenues AS (
    SELECT product_id, sum(price)::DECIMAL(22,2) AS revenue
    FROM shop_items
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER w AS product_rank, sum(revenue) OVER w AS so_far, sum(revenue) OVER () AS total
    FROM revenues
    WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, product_rank, so_far::DOUBLE / total::DOUBLE * 100 AS cumulative_percent,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
