SELECT unnest(['open_price', 'close_price', 'volume']) AS feature
