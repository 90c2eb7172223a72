WITH sheets(name, n_rows) AS (
    SELECT 'payment_analysis', count(*) FROM ${plans/payment_method_counts}
    UNION ALL
    SELECT 'top_categories', count(*) FROM ${plans/top_revenue_categories}
    UNION ALL
    SELECT 'delivery_analysis', count(*) FROM ${plans/delivery_time_by_state}
    UNION ALL
    SELECT 'monthly_sales', count(*) FROM ${plans/monthly_sales}
    UNION ALL
    SELECT 'order_values', count(*) FROM ${plans/payment_values}
    UNION ALL
    SELECT 'freight_vs_payment', count(*) FROM ${plans/freight_vs_payment}
    UNION ALL
    SELECT 'orders_sample', least(count(*), 1000)
    FROM shop_orders JOIN shop_customers USING (customer_id) JOIN shop_payments USING (order_id)
)
SELECT name, left(name, 31) AS sheet_name, n_rows
FROM sheets
