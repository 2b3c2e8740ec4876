-- Every basket's shares and order facts.
-- uses: enriched_lines
SELECT order_id,
       avg(reordered) AS reordered, avg(organic) AS organic, avg(popular) AS popular,
       avg(prepared) AS prepared, avg(dairy) AS dairy, avg(gluten) AS gluten, avg(snack) AS snack,
       avg(meat) AS meat, avg(fish) AS fish, avg(beverage) AS beverage, avg(veg) AS veg,
       user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order,
       order_size, size_cat
FROM enriched_lines
GROUP BY ALL
