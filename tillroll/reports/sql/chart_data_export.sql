WITH money(dataset, label, amount) AS (
    SELECT 'monthly_shipping_cost', strftime(month, '%Y-%m'), avg_shipping_cost FROM ${plans/monthly_shipping_cost}
    UNION ALL
    SELECT 'delivered_item_prices', NULL, price FROM ${plans/delivered_item_prices}
    UNION ALL
    SELECT 'basket_size_vs_value', product_count::VARCHAR, total_order_value FROM ${plans/basket_size_vs_value}
)
SELECT dataset, label, format('${:,.2f}', amount) AS value FROM money
UNION ALL
SELECT 'delivery_delay_by_state', state, avg_delay_days::VARCHAR FROM ${plans/delivery_delay_by_state}
UNION ALL
SELECT 'top_canceled_categories', category_name, canceled_orders::VARCHAR FROM ${plans/top_canceled_categories}
UNION ALL
SELECT 'status_share', status, printf('%.1f%%', percent) FROM ${plans/status_share}
