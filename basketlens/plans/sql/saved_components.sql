-- Every saved component with a map of its finite weights.
SELECT kind, revision, component, revision = max(revision) OVER (PARTITION BY kind) AS is_newest,
       map_from_entries(list((feature, weight)) FILTER (isfinite(weight))) AS weights
FROM model_weights
GROUP BY kind, revision, component
