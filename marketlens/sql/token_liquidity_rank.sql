WITH r AS (
  SELECT question_id, token_id, outcome, market_id, asset_id, coalesce(bid_shares, 0) + coalesce(ask_shares, 0) AS total_shares
  FROM tracker WHERE retrieve_time = (SELECT max(retrieve_time) FROM tracker))
SELECT CAST(row_number() OVER (ORDER BY total_shares DESC, token_id, market_id, asset_id) AS INTEGER) AS rank,
  question_id, token_id, outcome, total_shares
FROM r ORDER BY rank LIMIT 20
