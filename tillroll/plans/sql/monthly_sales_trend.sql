WITH sales AS (
    SELECT date_trunc('month', purchased_at) AS first_day, sum(price) AS sold
    FROM shop_orders JOIN shop_items USING (order_id)
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day FROM sales
), series AS (
    SELECT strftime(first_day, '%Y-%m') AS month, coalesce(sold, 0)::DECIMAL(22,2) AS total_sales
    FROM calendar LEFT JOIN sales USING (first_day)
)
SELECT month, total_sales,
       (total_sales - lag(total_sales) OVER w) / nullif(lag(total_sales) OVER w, 0) * 100 AS month_growth,
       (total_sales - lag(total_sales, 12) OVER w) / nullif(lag(total_sales, 12) OVER w, 0) * 100 AS year_growth,
       (total_sales + lag(total_sales) OVER w + lag(total_sales, 2) OVER w) / 3 AS moving_mean
FROM series
WINDOW w AS (ORDER BY month)
ORDER BY month
