-- Every scenario's request date and best class under the newest classifier.
-- uses: scenario_values, saved_components
WITH scores AS (
    SELECT scenario_id, component AS label,
           coalesce(any_value(weights['intercept']), 0)
           + sum(value * coalesce(weights[feature], 0) ORDER BY feature) AS score
    FROM scenario_values JOIN saved_components ON kind = 'classifier' AND is_newest
    GROUP BY scenario_id, component
)
SELECT scenario_id, requested_at::DATE AS request_date, label
FROM scores JOIN scenario_requests USING (scenario_id)
QUALIFY row_number() OVER (PARTITION BY scenario_id ORDER BY score DESC, label) = 1
