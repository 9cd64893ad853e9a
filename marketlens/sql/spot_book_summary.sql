SELECT currency_pair, retrieve_time,
  max(price) FILTER (WHERE side = 'bid') AS best_bid, min(price) FILTER (WHERE side = 'ask') AS best_ask,
  min(price) FILTER (WHERE side = 'ask') - max(price) FILTER (WHERE side = 'bid') AS spread,
  sum(volume) FILTER (WHERE side = 'bid') AS bid_volume, sum(volume) FILTER (WHERE side = 'ask') AS ask_volume,
  count(*) FILTER (WHERE side = 'bid') AS bid_levels, count(*) FILTER (WHERE side = 'ask') AS ask_levels
FROM spot GROUP BY currency_pair, retrieve_time
