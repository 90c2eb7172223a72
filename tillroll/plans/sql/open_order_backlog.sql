WITH live AS (
    SELECT purchased_at::DATE AS purchased, delivered_at::DATE AS delivered, promised_at::DATE AS promised
    FROM shop_orders
    WHERE purchased_at IS NOT NULL
      AND (status IS NULL OR status NOT IN ('canceled', 'unavailable'))
      AND (status IS DISTINCT FROM 'delivered' OR delivered_at IS NOT NULL)
), calendar AS (
    SELECT unnest(generate_series(min(purchased), max(purchased), INTERVAL 1 DAY))::DATE AS day FROM live
)
SELECT day, count(purchased) AS n_open, count(*) FILTER (promised <= day) AS n_overdue
FROM calendar LEFT JOIN live ON purchased <= day AND coalesce(delivered, DATE 'infinity') > day
GROUP BY day
ORDER BY day
