WITH r AS (
  SELECT question, outcome, tags, token_id, market_id, asset_id, ask_price, bid_price, ask_price - bid_price AS spread,
    CASE WHEN (ask_price + bid_price) / 2 <> 0 THEN (ask_price - bid_price) / ((ask_price + bid_price) / 2) * 100 END AS spread_pct,
    bid_shares, ask_shares
  FROM tracker WHERE retrieve_time = (SELECT max(retrieve_time) FROM tracker)
    AND ask_price IS NOT NULL AND bid_price IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY spread_pct DESC NULLS LAST, token_id, market_id, asset_id) AS INTEGER) AS rank,
  question, outcome, tags, token_id, ask_price, bid_price, spread, spread_pct, bid_shares, ask_shares
FROM r ORDER BY rank LIMIT 10
