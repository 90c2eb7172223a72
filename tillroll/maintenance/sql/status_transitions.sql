WITH moves AS (
    SELECT status AS from_status, lead(status) OVER w AS to_status,
           (epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS wait
    FROM ${maintenance/order_status_history}
    WINDOW w AS (PARTITION BY order_id ORDER BY version)
    QUALIFY NOT is_deleted AND NOT lead(is_deleted) OVER w
)
SELECT from_status, to_status, count(*) AS n_moves, quantile_cont(wait, 0.5) AS p50_hours,
       quantile_cont(wait, 0.9) AS p90_hours
FROM moves
GROUP BY from_status, to_status
