WITH numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY order_id, customer_id, status, purchased_at, delivered_at, promised_at) AS nth_copy,
           count(DISTINCT (customer_id, status, purchased_at, delivered_at, promised_at)) OVER (
               PARTITION BY order_id) AS n_variants
    FROM shop_orders
)
SELECT order_id, customer_id, status, purchased_at, delivered_at, promised_at,
       CASE WHEN order_id IS NULL THEN 'no_id'
            WHEN nth_copy > 1 THEN 'copy'
            WHEN n_variants > 1 THEN 'conflict'
            WHEN (customer_id IN (SELECT customer_id FROM shop_customers)) IS NOT TRUE THEN 'no_customer'
            WHEN purchased_at IS NULL THEN 'no_purchase_time'
            WHEN delivered_at < purchased_at OR promised_at < purchased_at THEN 'bad_times'
            WHEN status = 'delivered' AND delivered_at IS NULL THEN 'no_delivery_time'
            ELSE 'ok' END AS verdict
FROM numbered
