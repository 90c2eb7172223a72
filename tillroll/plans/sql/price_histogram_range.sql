SELECT bin, lower_edge, upper_edge, n_items
FROM ${plans/price_histogram}
WHERE in_range
ORDER BY bin
