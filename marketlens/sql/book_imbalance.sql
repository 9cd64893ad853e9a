SELECT question_id, token_id, market_id, asset_id, retrieve_time, bid_shares, ask_shares,
  CASE WHEN bid_shares + ask_shares <> 0 THEN (bid_shares - ask_shares) / (bid_shares + ask_shares) END AS imbalance
FROM tracker
