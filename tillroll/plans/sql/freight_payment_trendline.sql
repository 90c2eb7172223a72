SELECT method, count(*) AS n_pairs,
       CASE WHEN min(freight) < max(freight) THEN regr_slope(amount, freight) END AS slope,
       CASE WHEN min(freight) < max(freight) THEN regr_intercept(amount, freight) END AS intercept,
       CASE WHEN min(freight) < max(freight) AND min(amount) < max(amount) THEN corr(amount, freight) END AS correlation
FROM shop_items JOIN shop_payments USING (order_id) JOIN shop_orders USING (order_id)
WHERE freight IS NOT NULL AND amount IS NOT NULL
GROUP BY method
