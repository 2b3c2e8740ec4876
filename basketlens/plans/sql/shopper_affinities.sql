-- Means over all of each user's lines.
-- uses: enriched_lines
SELECT user_id, count(*) AS n_lines,
       avg(days_since_prior_order) AS days_since_prior_order, avg(reordered) AS reordered,
       avg(organic) AS organic, avg(popular) AS popular, avg(prepared) AS prepared, avg(dairy) AS dairy,
       avg(gluten) AS gluten, avg(snack) AS snack, avg(meat) AS meat, avg(fish) AS fish,
       avg(beverage) AS beverage, avg(veg) AS veg
FROM enriched_lines
WHERE user_id IS NOT NULL
GROUP BY user_id
