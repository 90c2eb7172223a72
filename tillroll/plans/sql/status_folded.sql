WITH counts AS (
    SELECT status, count(*) AS n, sum(count(*)) OVER ()::DOUBLE AS total FROM shop_orders GROUP BY status
), slices AS (
    SELECT n / total * 100 < 3 AS is_other, CASE WHEN is_other THEN 'Other' ELSE status END AS name, total,
           sum(n)::BIGINT AS status_count, count(*) AS n_statuses
    FROM counts
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY is_other, status_count DESC, name NULLS LAST)::INTEGER AS position,
       name AS status, status_count, status_count / total * 100 AS percent, is_other, n_statuses
FROM slices
ORDER BY position
