WITH last_changes AS (
    SELECT DISTINCT ON (order_id) * FROM shop_order_changes ORDER BY order_id, changed_at DESC, change_id DESC
)
SELECT * FROM shop_orders ANTI JOIN last_changes USING (order_id)
UNION ALL
SELECT order_id, customer_id, status, purchased_at, delivered_at, promised_at FROM last_changes WHERE op <> 'delete'
