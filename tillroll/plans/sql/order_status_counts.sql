SELECT status, count(*) AS status_count
FROM shop_orders
GROUP BY status
ORDER BY status_count DESC, status NULLS LAST
