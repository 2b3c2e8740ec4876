-- The fraction of usable shoppers who are strictly below each one.
-- uses: usable_shoppers
SELECT user_id,
       (rank() OVER (ORDER BY order_size_mean) - 1) / count(*) OVER () AS order_size_mean_rank,
       (rank() OVER (ORDER BY days_since_prior_order) - 1) / count(*) OVER () AS days_since_prior_order_rank,
       (rank() OVER (ORDER BY reordered) - 1) / count(*) OVER () AS reordered_rank,
       (rank() OVER (ORDER BY organic) - 1) / count(*) OVER () AS organic_rank,
       (rank() OVER (ORDER BY popular) - 1) / count(*) OVER () AS popular_rank,
       (rank() OVER (ORDER BY prepared) - 1) / count(*) OVER () AS prepared_rank,
       (rank() OVER (ORDER BY dairy) - 1) / count(*) OVER () AS dairy_rank,
       (rank() OVER (ORDER BY gluten) - 1) / count(*) OVER () AS gluten_rank,
       (rank() OVER (ORDER BY snack) - 1) / count(*) OVER () AS snack_rank,
       (rank() OVER (ORDER BY meat) - 1) / count(*) OVER () AS meat_rank,
       (rank() OVER (ORDER BY fish) - 1) / count(*) OVER () AS fish_rank,
       (rank() OVER (ORDER BY beverage) - 1) / count(*) OVER () AS beverage_rank,
       (rank() OVER (ORDER BY veg) - 1) / count(*) OVER () AS veg_rank
FROM usable_shoppers
