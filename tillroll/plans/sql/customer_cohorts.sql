WITH purchases AS (
    SELECT customer_id, purchased_at, min(purchased_at) OVER (PARTITION BY customer_id) AS first_purchase
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
), counts AS (
    SELECT strftime(first_purchase, '%Y-%m') AS cohort,
           date_diff('month', first_purchase, purchased_at)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS n_customers
    FROM purchases
    GROUP BY ALL
)
SELECT *, first_value(n_customers) OVER (PARTITION BY cohort ORDER BY months_since) AS cohort_size,
       n_customers / cohort_size * 100 AS retained_percent
FROM counts
