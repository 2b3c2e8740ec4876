-- Each label's share of the labelled panel, and its balancing weight.
SELECT label, count(*) AS n_shoppers, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced_weight
FROM panel_shoppers
WHERE label IS NOT NULL
GROUP BY label
