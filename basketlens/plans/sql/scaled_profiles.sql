-- The usable shoppers, standardized.
-- uses: usable_shoppers
SELECT user_id,
       CASE WHEN min(COLUMNS(* EXCLUDE (user_id, label))) OVER ()
               = max(COLUMNS(* EXCLUDE (user_id, label))) OVER () THEN 0
            ELSE (COLUMNS(* EXCLUDE (user_id, label)) - avg(COLUMNS(* EXCLUDE (user_id, label))) OVER ())
                 / stddev_pop(COLUMNS(* EXCLUDE (user_id, label))) OVER () END,
       label
FROM usable_shoppers
