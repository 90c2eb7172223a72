WITH counts AS (
    SELECT state, method AS own_name, count(*) AS n, sum(count(*)) OVER (PARTITION BY state) AS total,
           n * 100 < 3 * total AS is_other
    FROM shop_orders JOIN shop_payments USING (order_id) JOIN shop_customers USING (customer_id)
    GROUP BY state, method
)
SELECT state, if(is_other, 'Other', own_name) AS method, is_other, sum(n)::BIGINT AS payment_count,
       count(*) AS n_methods, sum(n) / any_value(total) * 100 AS percent
FROM counts
GROUP BY ALL
