WITH last_changes AS (
    SELECT DISTINCT ON (order_id) * FROM shop_order_changes ORDER BY order_id, changed_at DESC, change_id DESC
), both_states AS (
    SELECT false AS is_new, order_id, customer_id, purchased_at FROM shop_orders
    UNION ALL
    SELECT true, order_id, customer_id, purchased_at FROM shop_orders ANTI JOIN last_changes USING (order_id)
    UNION ALL
    SELECT true, order_id, customer_id, purchased_at FROM last_changes WHERE op <> 'delete'
)
SELECT strftime(purchased_at, '%Y-%m') AS month, state, sum(price) FILTER (is_new)::DECIMAL(22,2) AS total_sales,
       sum(price) FILTER (NOT is_new)::DECIMAL(22,2) AS previous_sales
FROM both_states JOIN shop_items USING (order_id) JOIN shop_customers USING (customer_id)
WHERE purchased_at IS NOT NULL
GROUP BY ALL
HAVING bool_or(is_new)
