WITH records AS (
    SELECT file_name, table_name, line_text,
           CASE table_name
               WHEN 'shop_orders' THEN ['id', 'id', 'text', 'time', 'time', 'time']
               WHEN 'shop_items' THEN ['id', 'id', 'id', 'money', 'money']
               WHEN 'shop_payments' THEN ['id', 'text', 'money']
               WHEN 'shop_customers' THEN ['id', 'text', 'text']
           END AS kinds,
           [if(f LIKE '"%', f[2:-2], f)
            FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1)] AS texts
    FROM shop_import_lines
    WHERE line_no > 1
)
SELECT file_name, table_name,
       CASE WHEN kinds IS NULL THEN 'unknown_table'
            WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'bad_shape'
            WHEN len(texts) <> len(kinds) THEN 'bad_shape'
            WHEN list_bool_and(list_transform(texts, lambda text, i: text = '' OR CASE kinds[i]
                WHEN 'id' THEN regexp_full_match(text, '\d{1,18}')
                WHEN 'money' THEN regexp_full_match(text, '-?\d{1,10}(\.\d\d?)?')
                WHEN 'time' THEN len(text) = 19 AND try_cast(text AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM text
                ELSE true END)) THEN 'loaded'
            ELSE 'bad_value' END AS outcome,
       count(*) AS n_lines
FROM records
GROUP BY 1, 2, 3
