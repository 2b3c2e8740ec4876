-- Each order type's baskets and mean measures.
-- uses: typed_baskets
SELECT label, count(*) AS n_baskets,
       avg(reordered) AS reordered, avg(organic) AS organic, avg(popular) AS popular,
       avg(prepared) AS prepared, avg(dairy) AS dairy, avg(gluten) AS gluten, avg(snack) AS snack,
       avg(meat) AS meat, avg(fish) AS fish, avg(beverage) AS beverage, avg(veg) AS veg,
       avg(order_size) AS order_size, avg(order_dow) AS order_dow,
       avg(order_hour_of_day) AS order_hour_of_day, avg(days_since_prior_order) AS days_since_prior_order,
       avg(order_number) AS order_number
FROM typed_baskets
GROUP BY label
