-- Accuracy and weighted precision, recall and F1. Averaging over shoppers does the weighting.
-- uses: predictions_by_revision
WITH precisions AS (
    SELECT revision, prediction AS label, avg((label = prediction)::INT) AS precision
    FROM predictions_by_revision GROUP BY revision, prediction
), recalls AS (
    SELECT revision, label, avg((label = prediction)::INT) AS recall
    FROM predictions_by_revision GROUP BY revision, label
)
SELECT revision, count(*) AS n_shoppers, avg((label = prediction)::INT) AS accuracy,
       avg(coalesce(precision, 0)) AS weighted_precision, avg(recall) AS weighted_recall,
       avg(coalesce(2 * precision * recall / nullif(precision + recall, 0), 0)) AS weighted_f1
FROM predictions_by_revision JOIN recalls USING (revision, label) LEFT JOIN precisions USING (revision, label)
GROUP BY revision
