WITH layout(place, name, scaled_columns) AS (
    VALUES (1, 'payment_analysis', 'payment_count'), (2, 'top_categories', 'total_revenue'),
           (3, 'delivery_analysis', 'avg_delivery_days'), (4, 'monthly_sales', 'total_sales'),
           (5, 'order_values', 'amount'), (6, 'freight_vs_payment', 'freight,amount'), (7, 'orders_sample', 'amount')
)
SELECT sheet_name, row_number() OVER (ORDER BY place)::INTEGER AS position, n_rows, scaled_columns,
       sum(n_rows) OVER ()::BIGINT AS total_rows
FROM ${reports/report_manifest} JOIN layout USING (name)
WHERE n_rows > 0 OR name = 'orders_sample'
ORDER BY position
