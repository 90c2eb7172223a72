WITH sales AS (
    SELECT date_trunc('month', purchased_at) AS first_day, state, sum(price) AS sold
    FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT state,
           unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM sales)) AS first_day
    FROM (SELECT DISTINCT state FROM sales)
), running AS (
    SELECT strftime(grid.first_day, '%Y-%m') AS month, grid.state, coalesce(sold, 0)::DECIMAL(22,2) AS total_sales,
           sum(total_sales) OVER (PARTITION BY grid.state ORDER BY grid.first_day)::DECIMAL(22,2) AS running_sales
    FROM grid LEFT JOIN sales ON sales.first_day = grid.first_day AND sales.state IS NOT DISTINCT FROM grid.state
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY month ORDER BY running_sales DESC, state NULLS LAST)::INTEGER AS state_rank
    FROM running
)
SELECT *, lag(state_rank) OVER (PARTITION BY state ORDER BY month) - state_rank AS rank_change
FROM ranked
