WITH states AS (
    SELECT DISTINCT order_id, changed_at, change_id, if(op = 'delete', NULL, status) AS status,
           op = 'delete' AS is_deleted
    FROM shop_order_changes
), starts AS (
    SELECT *
    FROM states
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
    QUALIFY status IS DISTINCT FROM lag(status) OVER w OR is_deleted IS DISTINCT FROM lag(is_deleted) OVER w
)
SELECT order_id, row_number() OVER w::INTEGER AS version, status, is_deleted, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
