-- Order sizes in twenty bins of equal width. Decimals keep the comparisons exact.
-- uses: order_sizes
WITH bins AS (
    SELECT unnest(range(1, 21))::INT AS bin,
           min(order_size) - CASE WHEN min(order_size) = max(order_size) THEN 0.5 ELSE 0 END AS lo,
           max(order_size) + CASE WHEN min(order_size) = max(order_size) THEN 0.5 ELSE 0 END AS hi
    FROM order_sizes
    HAVING count(*) > 0
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_low, lo + bin * (hi - lo) / 20 AS bin_high,
       count(order_size) AS n_orders
FROM bins
LEFT JOIN order_sizes ON 20 * (order_size - lo) >= (bin - 1) * (hi - lo)
                     AND (20 * (order_size - lo) < bin * (hi - lo) OR bin = 20)
GROUP BY bin, lo, hi
