WITH chosen AS (
    SELECT DISTINCT ON (order_id) *
    FROM shop_orders
    WHERE order_id IS NOT NULL
    ORDER BY order_id, delivered_at DESC NULLS LAST, purchased_at DESC NULLS LAST, promised_at DESC NULLS LAST,
             status DESC NULLS LAST, customer_id DESC NULLS LAST
)
SELECT order_id, customer_id, status, strftime(purchased_at, '%Y-%m') AS month,
       (SELECT min(state) FROM shop_customers WHERE customer_id = o.customer_id) AS state,
       (SELECT count(*) FROM shop_items WHERE order_id = o.order_id) AS n_items,
       (SELECT coalesce(sum(price), 0) FROM shop_items WHERE order_id = o.order_id)::DECIMAL(22,2) AS item_value,
       (SELECT coalesce(sum(freight), 0) FROM shop_items WHERE order_id = o.order_id)::DECIMAL(22,2) AS freight_value,
       (SELECT count(*) FROM shop_payments WHERE order_id = o.order_id) AS n_payments,
       (SELECT coalesce(sum(amount), 0) FROM shop_payments WHERE order_id = o.order_id)::DECIMAL(22,2) AS paid,
       (epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400e6 AS delivery_days,
       (epoch_us(delivered_at) - epoch_us(promised_at)) / 86400e6 AS delay_days
FROM chosen o
