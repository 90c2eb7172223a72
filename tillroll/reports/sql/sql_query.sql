-- The default statement.
SELECT date_trunc('quarter', purchased_at)::TIMESTAMP AS quarter, count(*) AS n_orders,
       (avg(epoch_us(promised_at) - epoch_us(delivered_at)) / 86400e6)::DECIMAL(8,1) AS days_to_spare
FROM shop_orders
WHERE delivered_at IS NOT NULL
GROUP BY ALL
ORDER BY quarter NULLS LAST
