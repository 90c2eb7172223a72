WITH sold AS (
    SELECT customer_id, price, city AS spelling,
           trim(regexp_replace(strip_accents(state), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS plain_state,
           trim(regexp_replace(strip_accents(city), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS plain_city
    FROM shop_orders JOIN shop_items USING (order_id) JOIN shop_customers USING (customer_id)
)
SELECT nullif(upper(plain_state), '') AS state, nullif(lower(plain_city), '') AS city,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT spelling) AS n_spellings,
       sum(price)::DECIMAL(22,2) AS total_sales
FROM sold
GROUP BY ALL
