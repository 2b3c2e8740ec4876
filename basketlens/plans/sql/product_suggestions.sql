-- Each shopper's five best sellers of their predicted next order type that they have never bought.
-- uses: shopper_features, saved_components, assigned_order_types, lines
WITH numbers AS (
    SELECT *
    FROM (SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id, n_orders))::DOUBLE, 0) FROM shopper_features)
    UNPIVOT (number FOR feature IN (COLUMNS(* EXCLUDE user_id)))
), scaled AS (
    SELECT user_id, feature,
           CASE WHEN min(number) OVER users = max(number) OVER users THEN 0
                ELSE (number - avg(number) OVER users) / stddev_pop(number) OVER users END AS value
    FROM numbers
    WINDOW users AS (PARTITION BY feature)
), next_types AS (
    SELECT user_id, component AS label,
           coalesce(any_value(weights['intercept']), 0) + sum(value * coalesce(weights[feature], 0) ORDER BY feature) AS score
    FROM scaled JOIN saved_components ON kind = 'classifier' AND is_newest
    GROUP BY user_id, component
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, component) = 1
), sales AS (
    SELECT label, product_id, product_name, count(DISTINCT order_id) AS n_baskets
    FROM assigned_order_types JOIN lines USING (order_id) JOIN products USING (product_id)
    GROUP BY label, product_id, product_name
), bought AS (
    SELECT user_id, product_id FROM lines JOIN grocery_orders USING (order_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_baskets DESC, product_id)::INT AS suggestion_rank,
       label, product_id, product_name, n_baskets
FROM next_types JOIN sales USING (label) ANTI JOIN bought USING (user_id, product_id)
QUALIFY suggestion_rank <= 5
