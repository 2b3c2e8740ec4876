-- The names of the 51 shopper features.
SELECT 'n_dow_' || range AS feature FROM range(7)
UNION ALL
SELECT 'n_hod_' || range FROM range(24)
UNION ALL
SELECT unnest(['order_size_mean', 'order_size_std', 'order_size_amax', 'order_size_amin',
               'small', 'medium', 'large', 'xl', 'days_since_prior_order', 'reordered', 'organic', 'popular',
               'prepared', 'dairy', 'gluten', 'snack', 'meat', 'fish', 'beverage', 'veg'])
