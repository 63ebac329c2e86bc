SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, turnover, venue,
       pos, split
FROM $filled_prices
WHERE COLUMNS(*) IS NOT NULL
