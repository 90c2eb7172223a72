WITH owed AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight), 0) AS charged FROM shop_items GROUP BY order_id
), got AS (
    SELECT order_id, coalesce(sum(amount), 0) AS received FROM shop_payments GROUP BY order_id
)
SELECT order_id, coalesce(charged, 0)::DECIMAL(22,2) AS due, coalesce(received, 0)::DECIMAL(22,2) AS paid,
       (paid - due)::DECIMAL(22,2) AS difference,
       CASE WHEN charged IS NULL THEN 'no_items'
            WHEN received IS NULL THEN 'no_payment'
            WHEN difference > 0.01 THEN 'overpaid'
            WHEN difference < -0.01 THEN 'underpaid' END AS finding
FROM owed FULL JOIN got USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
