WITH records AS (
    SELECT line_id,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1)] AS texts
    FROM shop_import_lines
    WHERE table_name = 'shop_orders' AND line_no > 1
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){6}')
), valid AS MATERIALIZED (
    SELECT *
    FROM records
    WHERE regexp_full_match(texts[1], '\d{1,18}') AND coalesce(regexp_full_match(texts[2], '\d{1,18}'), true)
      AND list_bool_and([coalesce(len(t), 19) = 19 AND try_cast(t AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM t
                         FOR t IN texts[4:6]])
), typed AS (
    SELECT texts[1]::BIGINT AS order_id, texts[2]::BIGINT AS customer_id, texts[3] AS status,
           texts[4]::TIMESTAMP AS purchased_at, texts[5]::TIMESTAMP AS delivered_at,
           texts[6]::TIMESTAMP AS promised_at, line_id
    FROM valid
)
SELECT *
FROM typed ANTI JOIN shop_orders USING (order_id)
QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
