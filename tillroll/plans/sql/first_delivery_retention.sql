WITH orders AS (
    SELECT customer_id, order_id, max(purchased_at) AS purchased_at, max(delivered_at) AS delivered_at,
           max(promised_at) AS promised_at
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
), first_orders AS (
    SELECT DISTINCT ON (customer_id) *, max(purchased_at) OVER (PARTITION BY customer_id) AS last_purchase
    FROM orders
    WHERE purchased_at IS NOT NULL
    ORDER BY customer_id, purchased_at, order_id
)
SELECT strftime(purchased_at, '%Y-%m') AS cohort, delivered_at > promised_at AS was_late, count(*) AS n_customers,
       count(*) FILTER (last_purchase > delivered_at) AS n_returned, n_returned / n_customers * 100 AS returned_percent
FROM first_orders
WHERE was_late IS NOT NULL
GROUP BY cohort, was_late
