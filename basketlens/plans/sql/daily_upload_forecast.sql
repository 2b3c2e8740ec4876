-- The expected orders of every type by upload date.
-- uses: upload_forecast
SELECT uploaded_at::DATE AS upload_date, label, sum(n_shoppers)::BIGINT AS n_shoppers, count(*) AS n_uploads
FROM upload_forecast JOIN profile_uploads USING (upload_id)
GROUP BY upload_date, label
