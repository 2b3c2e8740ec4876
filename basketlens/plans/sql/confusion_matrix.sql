-- True against predicted labels, for every pair of observed labels.
-- uses: panel_predictions
WITH observed AS (SELECT label FROM panel_predictions UNION SELECT prediction FROM panel_predictions)
SELECT label, prediction, count(user_id) AS n_shoppers,
       n_shoppers / nullif(sum(n_shoppers) OVER (PARTITION BY label), 0) AS share
FROM (SELECT label, unnest(list(label) OVER ()) AS prediction FROM observed)
LEFT JOIN panel_predictions USING (label, prediction)
GROUP BY label, prediction
