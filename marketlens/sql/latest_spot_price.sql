SELECT orderbook_ts, price FROM spot_mids WHERE currency_pair = 'BTCUSDC' ORDER BY orderbook_ts DESC LIMIT 1
