SELECT greatest((SELECT max(retrieve_time) FROM arb),
                (SELECT orderbook_ts FROM spot_mids WHERE currency_pair = 'BTCUSDC' ORDER BY orderbook_ts DESC LIMIT 1)) AS last_refresh
