WITH totals(sheet_name, total) AS (
    SELECT 'payment_analysis', sum(payment_count)::DECIMAL(22,2) FROM ${plans/payment_method_counts}
    UNION ALL SELECT 'top_categories', sum(total_revenue) FROM ${plans/top_revenue_categories}
    UNION ALL SELECT 'delivery_analysis', sum(avg_delivery_days) FROM ${plans/delivery_time_by_state}
    UNION ALL SELECT 'monthly_sales', sum(total_sales) FROM ${plans/monthly_sales}
    UNION ALL SELECT 'order_values', sum(amount) FROM ${plans/payment_values}
    UNION ALL SELECT 'freight_vs_payment', sum(amount) FROM ${plans/freight_vs_payment}
)
SELECT 'sheet' AS kind, position, sheet_name AS name, n_rows, total::DECIMAL(22,2) AS total, NULL::VARCHAR AS top_state
FROM ${reports/workbook_export} LEFT JOIN totals USING (sheet_name)
UNION ALL
SELECT 'frame', frame, month, count(*), sum(total_sales)::DECIMAL(22,2), max(state) FILTER (state_rank = 1)
FROM ${plans/state_sales_frames}
GROUP BY frame, month
