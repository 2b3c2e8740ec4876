-- Every usable shopper's best class under every saved classifier.
-- uses: profile_values, saved_components
SELECT revision, is_newest, user_id, label, component AS prediction,
       coalesce(any_value(weights['intercept']), 0)
       + sum(value * coalesce(weights[feature], 0) ORDER BY feature) AS score,
       max(abs(value)) > 5 AS out_of_range
FROM profile_values JOIN saved_components ON kind = 'classifier'
GROUP BY revision, is_newest, user_id, label, component
QUALIFY row_number() OVER (PARTITION BY revision, user_id ORDER BY score DESC, component) = 1
