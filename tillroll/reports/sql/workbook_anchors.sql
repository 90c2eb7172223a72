WITH cells(sheet_name, column_name, cell) AS (
    SELECT 'payment_analysis', 'payment_count', payment_count::DOUBLE FROM ${plans/payment_method_counts}
    UNION ALL SELECT 'top_categories', 'total_revenue', total_revenue FROM ${plans/top_revenue_categories}
    UNION ALL SELECT 'delivery_analysis', 'avg_delivery_days', avg_delivery_days FROM ${plans/delivery_time_by_state}
    UNION ALL SELECT 'monthly_sales', 'total_sales', total_sales FROM ${plans/monthly_sales}
    UNION ALL SELECT 'order_values', 'amount', amount FROM ${plans/payment_values}
    UNION ALL SELECT 'freight_vs_payment', unnest(['freight', 'amount']), unnest([freight, amount]) FROM ${plans/freight_vs_payment}
)
SELECT sheet_name, column_name, count(cell) AS n_values, min(cell) AS min_value, median(cell) AS median_value,
       max(cell) AS max_value, 'AA0000' AS min_color, 'FFFF00' AS median_color, '00AA00' AS max_color
FROM cells
GROUP BY sheet_name, column_name
