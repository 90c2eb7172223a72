WITH left_rows(link, no_key, n_matches) AS (
    SELECT 'orders_customers', customer_id IS NULL,
           (SELECT count(*) FROM shop_customers WHERE customer_id = l.customer_id)
    FROM shop_orders l
    UNION ALL
    SELECT 'items_orders', order_id IS NULL,
           (SELECT count(*) FROM shop_orders WHERE order_id = l.order_id)
    FROM shop_items l
    UNION ALL
    SELECT 'payments_orders', order_id IS NULL,
           (SELECT count(*) FROM shop_orders WHERE order_id = l.order_id)
    FROM shop_payments l
    UNION ALL
    SELECT 'items_payments', order_id IS NULL,
           (SELECT count(*) FROM shop_payments WHERE order_id = l.order_id)
    FROM shop_items l
    UNION ALL
    SELECT 'items_products', product_id IS NULL,
           (SELECT count(*) FROM shop_products WHERE product_id = l.product_id)
    FROM shop_items l
    UNION ALL
    SELECT 'items_sellers', seller_id IS NULL,
           (SELECT count(*) FROM shop_sellers WHERE seller_id = l.seller_id)
    FROM shop_items l
    UNION ALL
    SELECT 'products_labels', category IS NULL,
           (SELECT count(*) FROM shop_category_labels WHERE category = l.category)
    FROM shop_products l
), links AS (
    SELECT unnest(['orders_customers', 'items_orders', 'payments_orders', 'items_payments', 'items_products',
                   'items_sellers', 'products_labels']) AS link
)
SELECT link, count(n_matches) AS n_rows, count(*) FILTER (no_key) AS n_null_key,
       count(*) FILTER (NOT no_key AND n_matches = 0) AS n_unmatched, count(*) FILTER (n_matches > 1) AS n_multiplied,
       coalesce(sum(n_matches), 0)::BIGINT AS n_joined
FROM links LEFT JOIN left_rows USING (link)
GROUP BY link
