SELECT retrieve_time, count(DISTINCT question_id) AS markets, count(DISTINCT token_id) AS tokens, count(*) AS levels,
  sum(shares) FILTER (WHERE lower(side) = 'bid') AS bid_shares, sum(shares) FILTER (WHERE lower(side) = 'ask') AS ask_shares
FROM levels GROUP BY retrieve_time
