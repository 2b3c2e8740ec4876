-- Every scenario's 51 features.
-- uses: scenario_values
PIVOT scenario_values
ON feature IN (
       'n_dow_0', 'n_dow_1', 'n_dow_2', 'n_dow_3', 'n_dow_4', 'n_dow_5', 'n_dow_6', 'n_hod_0', 'n_hod_1',
       'n_hod_2', 'n_hod_3', 'n_hod_4', 'n_hod_5', 'n_hod_6', 'n_hod_7', 'n_hod_8', 'n_hod_9', 'n_hod_10',
       'n_hod_11', 'n_hod_12', 'n_hod_13', 'n_hod_14', 'n_hod_15', 'n_hod_16', 'n_hod_17', 'n_hod_18',
       'n_hod_19', 'n_hod_20', 'n_hod_21', 'n_hod_22', 'n_hod_23', 'order_size_mean', 'order_size_std',
       'order_size_amax', 'order_size_amin', 'small', 'medium', 'large', 'xl', 'days_since_prior_order',
       'reordered', 'organic', 'popular', 'prepared', 'dairy', 'gluten', 'snack', 'meat', 'fish',
       'beverage', 'veg')
USING max(value)
GROUP BY scenario_id
