SELECT tick_id, symbol, pos, x AS price, was_filled,
       CASE WHEN pos <= n_train THEN 'train' ELSE 'valid' END AS split
FROM $tick_series
