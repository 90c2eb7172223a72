-- How many days ahead of their promise orders arrive, by quarter of purchase.
SELECT date_trunc('quarter', purchased_at) AS quarter,
       count(*) AS n_orders,
       (avg(extract(epoch FROM promised_at - delivered_at)) / 86400)::numeric(8, 1) AS days_to_spare
FROM shop_orders
WHERE delivered_at IS NOT NULL
GROUP BY 1
ORDER BY quarter ASC;
