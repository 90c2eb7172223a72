SELECT status, count(*) AS status_count, count(*)::DOUBLE / sum(count(*)) OVER ()::DOUBLE * 100 AS percent
FROM shop_orders
GROUP BY status
ORDER BY status_count DESC, status NULLS LAST
