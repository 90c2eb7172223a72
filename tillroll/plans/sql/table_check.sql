-- Every column becomes one list of its cells as text.
WITH tables AS (
    SELECT 'shop_orders' AS table_name, count(DISTINCT t) AS n_different,
           coalesce(list(COLUMNS(*)::VARCHAR), []) AS '\0' FROM shop_orders t
    UNION ALL BY NAME
    SELECT 'shop_items' AS table_name, count(DISTINCT t) AS n_different,
           coalesce(list(COLUMNS(*)::VARCHAR), []) AS '\0' FROM shop_items t
    UNION ALL BY NAME
    SELECT 'shop_payments' AS table_name, count(DISTINCT t) AS n_different,
           coalesce(list(COLUMNS(*)::VARCHAR), []) AS '\0' FROM shop_payments t
    UNION ALL BY NAME
    SELECT 'shop_customers' AS table_name, count(DISTINCT t) AS n_different,
           coalesce(list(COLUMNS(*)::VARCHAR), []) AS '\0' FROM shop_customers t
    UNION ALL BY NAME
    SELECT 'shop_products' AS table_name, count(DISTINCT t) AS n_different,
           coalesce(list(COLUMNS(*)::VARCHAR), []) AS '\0' FROM shop_products t
    UNION ALL BY NAME
    SELECT 'shop_sellers' AS table_name, count(DISTINCT t) AS n_different,
           coalesce(list(COLUMNS(*)::VARCHAR), []) AS '\0' FROM shop_sellers t
    UNION ALL BY NAME
    SELECT 'shop_category_labels' AS table_name, count(DISTINCT t) AS n_different,
           coalesce(list(COLUMNS(*)::VARCHAR), []) AS '\0' FROM shop_category_labels t
)
SELECT table_name, column_name, len(cells) AS n_rows, len(cells) - list_count(cells) AS n_null,
       list_unique(cells)::BIGINT AS n_distinct, len([c FOR c IN cells IF replace(c, ' ', '') = '']) AS n_blank,
       len(cells) - n_different AS n_repeated_rows
FROM (UNPIVOT tables ON COLUMNS(* EXCLUDE (table_name, n_different)) INTO NAME column_name VALUE cells)
