-- The five aisle names with the most lines.
-- uses: lines
SELECT (row_number() OVER (ORDER BY count(*) DESC, aisle))::INT AS aisle_rank, aisle, count(*) AS n_lines
FROM lines JOIN products USING (product_id) JOIN aisles USING (aisle_id)
WHERE aisle IS NOT NULL
GROUP BY aisle
QUALIFY aisle_rank <= 5
