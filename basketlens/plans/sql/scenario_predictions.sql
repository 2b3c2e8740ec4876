-- Every scenario's order type with that type's report.
-- uses: scenario_answers, order_type_report
SELECT * EXCLUDE (request_date) FROM scenario_answers LEFT JOIN order_type_report USING (label)
