SELECT tick_id, row_number() OVER ordered AS pos,
       (sum(coalesce(quantity, 0)) OVER ordered)::BIGINT AS running_quantity
FROM (SELECT DISTINCT tick_id, tick_time, quantity FROM price_ticks)
WHERE tick_time IS NOT NULL
WINDOW ordered AS (ORDER BY tick_time, tick_id)
