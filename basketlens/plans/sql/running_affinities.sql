-- The affinities that can be kept up delivery by delivery.
-- uses: shopper_affinities
SELECT * EXCLUDE (popular) FROM shopper_affinities
