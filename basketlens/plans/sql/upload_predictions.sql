-- The best class of every line of the accepted uploads.
-- uses: upload_cells, upload_verdicts, feature_names, saved_components
WITH numbers AS (
    SELECT upload_id, row_no, feature, coalesce(try_cast(cell AS DOUBLE), 0) AS number
    FROM upload_cells JOIN feature_names USING (feature) JOIN upload_verdicts USING (upload_id)
    WHERE status = 'accepted'
), scaled AS (
    SELECT upload_id, row_no, feature, max(abs(number)) OVER (PARTITION BY upload_id) > 5 AS rescaled,
           CASE WHEN NOT rescaled THEN number
                WHEN min(number) OVER file_column = max(number) OVER file_column THEN 0
                ELSE (number - avg(number) OVER file_column) / stddev_pop(number) OVER file_column END AS value
    FROM numbers
    WINDOW file_column AS (PARTITION BY upload_id, feature)
), users AS (
    SELECT upload_id, row_no, cell AS user_ref FROM upload_cells WHERE feature = 'user_id'
)
SELECT upload_id, row_no, user_ref, rescaled, component AS label,
       coalesce(any_value(weights['intercept']), 0)
       + sum(value * coalesce(weights[feature], 0) ORDER BY feature) AS score
FROM scaled LEFT JOIN users USING (upload_id, row_no) JOIN saved_components ON kind = 'classifier' AND is_newest
GROUP BY upload_id, row_no, user_ref, rescaled, component
QUALIFY row_number() OVER (PARTITION BY upload_id, row_no ORDER BY score DESC, component) = 1
