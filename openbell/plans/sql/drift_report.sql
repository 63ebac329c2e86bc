WITH categories AS (
    SELECT unnest(['venue', 'symbol']) AS name, date_trunc('week', request_time)::DATE AS seen_in,
           unnest([venue, symbol]) AS x
    FROM (SELECT DISTINCT * FROM inference_log)
),
changes AS (
    SELECT feature, 'drift' AS kind, NULL::DATE AS week_start, psi FROM $overall_drift
    UNION ALL
    SELECT feature, 'drift', NULL, psi FROM $category_drift
    UNION ALL
    SELECT feature, 'skew', week_start, psi_previous FROM $weekly_drift
    UNION ALL
    SELECT name, 'skew', period, psi FROM $category_skew
)
SELECT *, CASE WHEN psi > 0.25 THEN 'major' WHEN psi > 0.1 THEN 'moderate' ELSE 'slight' END
              AS magnitude
FROM changes
WHERE psi IS NOT NULL
