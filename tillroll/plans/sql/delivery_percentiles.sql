WITH spans AS (
    SELECT strftime(purchased_at, '%Y-%m') AS month, state, delivered_at > promised_at AS is_late,
           (epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400e6 AS span
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE status = 'delivered' AND purchased_at IS NOT NULL AND delivered_at IS NOT NULL
)
SELECT month, state, count(*) AS n_orders, count(*) FILTER (is_late) AS n_late,
       quantile_cont(span, 0.5) AS p50_days, quantile_cont(span, 0.9) AS p90_days,
       quantile_cont(span, 0.99) AS p99_days
FROM spans
GROUP BY month, state
