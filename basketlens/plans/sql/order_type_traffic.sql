-- Each order type's baskets in every hour of the week.
-- uses: typed_baskets
WITH in_week AS (
    SELECT * FROM typed_baskets WHERE order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
), hours AS (
    SELECT label, (hour // 24)::INT AS order_dow, (hour % 24)::INT AS order_hour_of_day
    FROM (SELECT label, unnest(range(168)) AS hour FROM in_week GROUP BY label)
)
SELECT label, order_dow, order_hour_of_day, count(order_id) AS n_baskets,
       n_baskets / nullif(sum(n_baskets) OVER (PARTITION BY order_dow, order_hour_of_day), 0) AS share_of_hour
FROM hours LEFT JOIN in_week USING (label, order_dow, order_hour_of_day)
GROUP BY label, order_dow, order_hour_of_day
