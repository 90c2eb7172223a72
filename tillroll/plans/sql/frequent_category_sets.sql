-- Frequent sets grow by one later label at a time; each row is a set and one order that holds it.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, label
    FROM shop_items JOIN shop_products USING (product_id) JOIN shop_category_labels USING (category)
    WHERE order_id IS NOT NULL AND label IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM members
), holders AS (
    SELECT order_id, [label] AS names
    FROM members
    QUALIFY count(*) OVER (PARTITION BY label) >= (SELECT greatest(10, n / 1000) FROM baskets)
    UNION ALL
    SELECT order_id, list_append(names, label)
    FROM holders JOIN members USING (order_id)
    WHERE label > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, label) >= (SELECT greatest(10, n / 1000) FROM baskets)
)
SELECT array_to_string(names, ' + ') AS categories, len(names)::INTEGER AS set_size, count(*) AS n_orders,
       count(*) / (SELECT n FROM baskets) AS support
FROM holders
GROUP BY names
