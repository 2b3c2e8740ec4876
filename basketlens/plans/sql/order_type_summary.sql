-- Each order type's mean shares and commonest timing and size, not yet described.
-- uses: typed_baskets
SELECT label,
       avg(reordered) AS reordered, avg(organic) AS organic, avg(popular) AS popular,
       avg(prepared) AS prepared, avg(dairy) AS dairy, avg(gluten) AS gluten, avg(snack) AS snack,
       avg(meat) AS meat, avg(fish) AS fish, avg(beverage) AS beverage, avg(veg) AS veg,
       (SELECT trunc(order_dow)::INT FROM typed_baskets WHERE label = summarized.label
        GROUP BY order_dow ORDER BY count(*) DESC, order_dow LIMIT 1) AS order_dow,
       (SELECT trunc(order_hour_of_day)::INT FROM typed_baskets WHERE label = summarized.label
        GROUP BY order_hour_of_day ORDER BY count(*) DESC, order_hour_of_day LIMIT 1) AS order_hour_of_day,
       (SELECT trunc(days_since_prior_order)::INT FROM typed_baskets WHERE label = summarized.label
        GROUP BY days_since_prior_order ORDER BY count(*) DESC, days_since_prior_order LIMIT 1)
       AS days_since_prior_order,
       (SELECT trunc(order_size)::INT FROM typed_baskets WHERE label = summarized.label
        GROUP BY order_size ORDER BY count(*) DESC, order_size LIMIT 1) AS order_size,
       NULL::VARCHAR AS description
FROM typed_baskets AS summarized
GROUP BY label
