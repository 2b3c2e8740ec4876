-- The baskets without any null.
-- uses: basket_features
SELECT * FROM basket_features WHERE COLUMNS(*) IS NOT NULL
