-- Every complete basket's nearest centroid in every saved revision.
-- uses: basket_values, saved_components
SELECT revision, is_newest, order_id, component AS label,
       sqrt(sum(pow(value - coalesce(weights[feature], 0), 2) ORDER BY feature)) AS distance
FROM basket_values JOIN saved_components ON kind = 'centroids'
GROUP BY revision, is_newest, order_id, component
QUALIFY row_number() OVER (PARTITION BY revision, order_id ORDER BY distance, component) = 1
