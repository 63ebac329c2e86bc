SELECT symbol, trade_date, row_id, open_price, high_price, low_price, close_price, volume, turnover,
       venue
FROM $current_prices
