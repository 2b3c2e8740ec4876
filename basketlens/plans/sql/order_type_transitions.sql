-- How often each order type directly follows each other.
-- uses: typed_baskets
WITH steps AS (
    SELECT lag(label) OVER history AS from_label, label AS to_label
    FROM typed_baskets
    WINDOW history AS (PARTITION BY user_id ORDER BY order_number, order_id)
    QUALIFY order_number::BIGINT - lag(order_number) OVER history = 1
)
SELECT from_label, to_label, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS share
FROM steps
GROUP BY from_label, to_label
