-- Each accepted upload's expected orders of every type, described.
-- uses: upload_predictions, label_descriptions
SELECT upload_id, label, count(row_no) AS n_shoppers,
       (sum(n_shoppers) OVER (PARTITION BY upload_id))::BIGINT AS total,
       coalesce(nullif(any_value(description), ''), 'No description available yet') AS description
FROM (SELECT upload_id, unnest([1, 2, 3, 4, 5, 6]) AS label FROM upload_predictions GROUP BY upload_id)
LEFT JOIN upload_predictions USING (upload_id, label)
LEFT JOIN label_descriptions USING (label)
GROUP BY upload_id, label
