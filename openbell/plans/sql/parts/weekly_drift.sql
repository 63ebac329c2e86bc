WITH requests AS (SELECT *, week_start AS period FROM $request_values)
SELECT *, period AS week_start FROM $binned_drift
