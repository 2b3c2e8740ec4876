-- The mean product of every pair of standardized features.
-- uses: profile_values
SELECT a.feature AS feature_a, b.feature AS feature_b, avg(a.value * b.value) AS correlation
FROM profile_values AS a JOIN profile_values AS b USING (user_id)
GROUP BY a.feature, b.feature
