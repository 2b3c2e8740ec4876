-- The Calinski-Harabasz ratio of every saved clustering.
-- uses: basket_values, labels_by_revision
WITH centred AS (
    SELECT revision, order_id, label, value,
           avg(value) OVER (PARTITION BY revision, feature, label) AS label_mean,
           avg(value) OVER (PARTITION BY revision, feature) AS overall_mean
    FROM basket_values JOIN labels_by_revision USING (order_id)
), scored AS (
    SELECT revision, count(DISTINCT label)::INT AS n_labels,
           sum(pow(value - label_mean, 2)) AS within_ss, sum(pow(label_mean - overall_mean, 2)) AS between_ss,
           between_ss * (count(DISTINCT order_id) - n_labels) / nullif(within_ss * (n_labels - 1), 0) AS score
    FROM centred
    GROUP BY revision
)
SELECT *, score IS NOT NULL AND row_number() OVER (ORDER BY score DESC, revision) = 1 AS is_best FROM scored
