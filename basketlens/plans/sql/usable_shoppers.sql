-- The labelled panel shoppers whose features are all finite.
SELECT *
FROM (SELECT * REPLACE (if(NOT isnan(order_size_std), order_size_std, 0) AS order_size_std)
      FROM panel_shoppers)
WHERE isfinite(COLUMNS(*)::DOUBLE)
