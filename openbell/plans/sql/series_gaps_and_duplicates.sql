WITH dates AS (
    SELECT symbol, trade_date, count(*) AS n_rows, count(DISTINCT row_id) AS n_deliveries,
           dense_rank() OVER (ORDER BY trade_date) AS day_no
    FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY symbol, trade_date
)
SELECT * EXCLUDE (day_no), lag(trade_date) OVER ordered AS previous_date,
       coalesce(day_no - lag(day_no) OVER ordered - 1, 0) AS missed_days
FROM dates
WINDOW ordered AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY n_rows > 1 OR missed_days > 0
