WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM shop_items WHERE product_id IS NOT NULL
), links AS (
    SELECT a.product_id AS one_end, b.product_id AS other_end
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
    HAVING count(*) >= 2
), smallest(product_id, group_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM members
    UNION ALL
    SELECT other_end, min(changed.group_id)
    FROM smallest changed
    JOIN links ON one_end = changed.product_id
    JOIN recurring.smallest known ON known.product_id = other_end
    WHERE changed.group_id < known.group_id
    GROUP BY other_end
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM smallest
