WITH counts AS (
    SELECT status, count(*) AS n, sum(count(*)) OVER ()::DOUBLE AS total FROM shop_orders GROUP BY status
), slices AS (
    SELECT status, n, total, false AS is_other, '' AS listing FROM counts WHERE n / total * 100 >= 3
    UNION ALL
    SELECT 'Other', sum(n)::BIGINT, total, true,
           chr(10) || '---' || string_agg(
               chr(10) || printf('%s: %d (%.1f%%)', coalesce(status, 'None'), n, n / total * 100), ''
               ORDER BY n DESC, status NULLS LAST)
    FROM counts
    WHERE n / total * 100 < 3
    GROUP BY total
)
SELECT row_number() OVER (ORDER BY is_other, n DESC, status NULLS LAST)::INTEGER AS position,
       status, n AS status_count, n / total * 100 AS percent, is_other,
       coalesce(status, 'None') || chr(10) || printf('%d (%.1f%%)', n, n / total * 100) || listing AS label
FROM slices
ORDER BY position
