-- Every order with each rule that it breaks.
WITH seen AS (
    SELECT *, if(isnan(days_since_prior_order), NULL, days_since_prior_order) AS gap,
           count(*) OVER (PARTITION BY user_id, order_number) AS n_with_number,
           count(*) OVER (PARTITION BY user_id ORDER BY order_number::BIGINT
                          RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS n_just_before,
           max(order_number) OVER (PARTITION BY user_id) AS last_number
    FROM grocery_orders
)
SELECT order_id, 'eval_set' AS rule, user_id FROM seen WHERE eval_set NOT IN ('prior', 'train', 'test')
UNION ALL
SELECT order_id, 'weekday', user_id FROM seen WHERE (order_dow BETWEEN 0 AND 6) IS NOT TRUE
UNION ALL
SELECT order_id, 'hour', user_id FROM seen WHERE (order_hour_of_day BETWEEN 0 AND 23) IS NOT TRUE
UNION ALL
SELECT order_id, 'gap', user_id FROM seen
WHERE order_number = 1 AND gap IS NOT NULL OR order_number <> 1 AND (gap BETWEEN 0 AND 30) IS NOT TRUE
UNION ALL
SELECT order_id, 'sequence', user_id FROM seen
WHERE order_number < 1 OR n_with_number > 1 OR order_number > 1 AND n_just_before = 0
UNION ALL
SELECT order_id, 'last_order', user_id FROM seen
WHERE eval_set = 'prior' AND order_number = last_number
   OR eval_set IN ('train', 'test') AND order_number < last_number
