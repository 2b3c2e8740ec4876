-- The twelve features of the complete baskets, standardized.
-- uses: complete_baskets
SELECT order_id,
       CASE WHEN min(COLUMNS(* EXCLUDE order_id)) OVER () = max(COLUMNS(* EXCLUDE order_id)) OVER () THEN 0
            ELSE (COLUMNS(* EXCLUDE order_id) - avg(COLUMNS(* EXCLUDE order_id)) OVER ())
                 / stddev_pop(COLUMNS(* EXCLUDE order_id)) OVER () END
FROM (SELECT order_id, reordered, organic, popular, prepared, dairy, gluten, snack, meat, fish, beverage, veg,
             order_size
      FROM complete_baskets)
