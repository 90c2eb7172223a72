SELECT 'horizontal_bar' AS chart, state AS label, NULL::DOUBLE AS x, avg_delay_days::DOUBLE AS y
FROM ${plans/delivery_delay_by_state}
UNION ALL
SELECT 'vertical_bar', category_name, NULL, canceled_orders FROM ${plans/top_canceled_categories}
UNION ALL
SELECT 'pie', label, position, status_count FROM ${plans/status_labels}
UNION ALL
SELECT 'line', strftime(month, '%Y-%m'), NULL, avg_shipping_cost FROM ${plans/monthly_shipping_cost}
UNION ALL
SELECT 'histogram', NULL, lower_edge, n_items FROM ${plans/price_histogram_range}
UNION ALL
SELECT 'scatter', NULL, product_count, total_order_value FROM ${plans/basket_size_vs_value}
