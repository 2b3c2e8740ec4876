-- The size and shares of every order id, as far as they can be kept up line by line.
-- uses: enriched_lines
SELECT order_id, count(*) AS order_size,
       avg(reordered) AS reordered, avg(organic) AS organic, avg(prepared) AS prepared,
       avg(dairy) AS dairy, avg(gluten) AS gluten, avg(snack) AS snack, avg(meat) AS meat,
       avg(fish) AS fish, avg(beverage) AS beverage, avg(veg) AS veg
FROM enriched_lines
GROUP BY order_id
