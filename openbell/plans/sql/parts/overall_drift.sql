WITH requests AS (SELECT *, 0 AS period FROM $request_values)
SELECT * FROM $monitored_features LEFT JOIN $binned_drift USING (feature)
