-- Each order type in words.
-- uses: order_type_summary, label_descriptions
SELECT label,
       printf('%.1f%%', 100 * reordered) AS reordered_pct, printf('%.1f%%', 100 * organic) AS organic_pct,
       printf('%.1f%%', 100 * popular) AS popular_pct, printf('%.1f%%', 100 * prepared) AS prepared_pct,
       printf('%.1f%%', 100 * dairy) AS dairy_pct, printf('%.1f%%', 100 * gluten) AS gluten_pct,
       printf('%.1f%%', 100 * snack) AS snack_pct, printf('%.1f%%', 100 * meat) AS meat_pct,
       printf('%.1f%%', 100 * fish) AS fish_pct, printf('%.1f%%', 100 * beverage) AS beverage_pct,
       printf('%.1f%%', 100 * veg) AS veg_pct,
       order_hour_of_day || ':00 on ' || MAP {0: 'Sunday', 1: 'Monday', 2: 'Tuesday', 3: 'Wednesday',
                                              4: 'Thursday', 5: 'Friday', 6: 'Saturday'}[order_dow] AS ordered_at,
       coalesce(nullif(label_descriptions.description, ''), 'No description available yet') AS description
FROM order_type_summary LEFT JOIN label_descriptions USING (label)
