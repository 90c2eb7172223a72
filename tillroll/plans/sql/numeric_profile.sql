WITH sheet AS (
    SELECT freight::DOUBLE AS freight, amount::DOUBLE AS amount
    FROM shop_items JOIN shop_payments USING (order_id) JOIN shop_orders USING (order_id)
    WHERE freight IS NOT NULL AND amount IS NOT NULL
)
SELECT 'freight' AS column_name, count(*) AS n_values, min(freight) AS min_value, median(freight) AS median_value,
       max(freight) AS max_value
FROM sheet
UNION ALL
SELECT 'amount', count(*), min(amount), median(amount), max(amount)
FROM sheet
