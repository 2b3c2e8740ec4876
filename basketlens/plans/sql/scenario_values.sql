-- Every scenario's standardized value of every feature.
-- uses: feature_names, saved_components
WITH cells AS (
    SELECT *, unnest((SELECT list(feature) FROM feature_names)) AS feature
    FROM (SELECT DISTINCT * FROM scenario_requests)
)
SELECT scenario_id, feature,
       coalesce(sum(weights[feature] * [habit / 100, frequency, health / 100, time_of_day / 100][component]), 0)
       + any_value(if(diet_veg AND feature = 'veg', 2, 0)
                   + if(diet_veg AND feature IN ('meat', 'fish'), -2, 0)
                   + if(diet_gf AND feature = 'gluten', -2, 0)
                   + if(diet_xlac AND feature = 'dairy', -2, 0)
                   + if(diet_meat AND feature IN ('meat', 'fish'), 2, 0)
                   + if(diet_meat AND feature = 'snack', -2, 0)) AS value
FROM cells LEFT JOIN saved_components ON kind = 'factors' AND is_newest AND component BETWEEN 1 AND 4
GROUP BY scenario_id, feature
