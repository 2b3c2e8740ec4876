-- Timing and size habits over complete earlier baskets.
-- uses: complete_baskets
SELECT user_id, count(*) AS n_orders,
       count(*) FILTER (order_dow = 0) AS n_dow_0, count(*) FILTER (order_dow = 1) AS n_dow_1,
       count(*) FILTER (order_dow = 2) AS n_dow_2, count(*) FILTER (order_dow = 3) AS n_dow_3,
       count(*) FILTER (order_dow = 4) AS n_dow_4, count(*) FILTER (order_dow = 5) AS n_dow_5,
       count(*) FILTER (order_dow = 6) AS n_dow_6, count(*) FILTER (hour = 0) AS n_hod_0,
       count(*) FILTER (hour = 1) AS n_hod_1, count(*) FILTER (hour = 2) AS n_hod_2,
       count(*) FILTER (hour = 3) AS n_hod_3, count(*) FILTER (hour = 4) AS n_hod_4,
       count(*) FILTER (hour = 5) AS n_hod_5, count(*) FILTER (hour = 6) AS n_hod_6,
       count(*) FILTER (hour = 7) AS n_hod_7, count(*) FILTER (hour = 8) AS n_hod_8,
       count(*) FILTER (hour = 9) AS n_hod_9, count(*) FILTER (hour = 10) AS n_hod_10,
       count(*) FILTER (hour = 11) AS n_hod_11, count(*) FILTER (hour = 12) AS n_hod_12,
       count(*) FILTER (hour = 13) AS n_hod_13, count(*) FILTER (hour = 14) AS n_hod_14,
       count(*) FILTER (hour = 15) AS n_hod_15, count(*) FILTER (hour = 16) AS n_hod_16,
       count(*) FILTER (hour = 17) AS n_hod_17, count(*) FILTER (hour = 18) AS n_hod_18,
       count(*) FILTER (hour = 19) AS n_hod_19, count(*) FILTER (hour = 20) AS n_hod_20,
       count(*) FILTER (hour = 21) AS n_hod_21, count(*) FILTER (hour = 22) AS n_hod_22,
       count(*) FILTER (hour = 23) AS n_hod_23,
       avg(order_size) AS order_size_mean, stddev_samp(order_size) AS order_size_std,
       max(order_size) AS order_size_amax, min(order_size) AS order_size_amin,
       count(*) FILTER (size_cat = 'small') AS small, count(*) FILTER (size_cat = 'medium') AS medium,
       count(*) FILTER (size_cat = 'large') AS large, count(*) FILTER (size_cat = 'xl') AS xl
FROM (SELECT *, order_hour_of_day AS hour FROM complete_baskets WHERE eval_set = 'prior')
GROUP BY user_id
