SELECT model_version, lag_no,
       coalesce(sum(weight) FILTER (tensor = 'kernel' AND row_no = lag_no AND col_no = 0), 0)
           AS kernel,
       coalesce(sum(weight) FILTER (tensor = 'bias' AND row_no = 0 AND col_no = 0), 0) AS bias
FROM (SELECT *, unnest(range(40)) AS lag_no FROM model_weights WHERE model_name = 'linear')
GROUP BY model_version, lag_no
