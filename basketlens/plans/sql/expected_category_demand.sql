-- The lines that each accepted upload should expect per food category.
-- uses: upload_predictions, typed_baskets
WITH typical AS (
    SELECT label, category, avg(share * order_size) AS typical_lines
    FROM typed_baskets
    UNPIVOT (share FOR category IN (prepared, dairy, gluten, snack, meat, fish, beverage, veg))
    GROUP BY label, category
), wanted AS (
    SELECT upload_id, label,
           unnest(['prepared', 'dairy', 'gluten', 'snack', 'meat', 'fish', 'beverage', 'veg']) AS category
    FROM upload_predictions
)
SELECT upload_id, category, count(*) AS n_shoppers, coalesce(sum(typical_lines), 0) AS expected_lines
FROM wanted LEFT JOIN typical USING (label, category)
GROUP BY upload_id, category
