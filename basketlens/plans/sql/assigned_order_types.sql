-- Every complete basket's nearest centroid in the newest revision.
-- uses: labels_by_revision
SELECT order_id, user_id, label, distance
FROM labels_by_revision JOIN grocery_orders USING (order_id)
WHERE is_newest
