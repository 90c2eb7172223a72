SELECT month, avg_shipping_cost
FROM ${plans/monthly_shipping_cost}
WHERE strftime(month, '%Y-%m') BETWEEN '2022-02' AND '2023-06'
ORDER BY month
