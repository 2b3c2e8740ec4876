-- The missing values of each basket column.
-- uses: basket_features
SELECT column_name, n_baskets - n_present AS n_missing, n_baskets
FROM (SELECT count(*) AS n_baskets, count(COLUMNS(* EXCLUDE (order_id))) FROM basket_features)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_baskets))))
