-- The mean shares, standardized across the order types.
-- uses: cluster_means
SELECT feature, label, mean_share,
       coalesce((mean_share - avg(mean_share) OVER types) / nullif(stddev_pop(mean_share) OVER types, 0), 0) AS z
FROM cluster_means
UNPIVOT (mean_share FOR feature IN (reordered, organic, popular, prepared, dairy, gluten, snack,
                                    meat, fish, beverage, veg))
WINDOW types AS (PARTITION BY feature)
