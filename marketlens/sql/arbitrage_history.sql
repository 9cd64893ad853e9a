SELECT question_id, market_id, count(*) AS snapshots, count(*) FILTER (WHERE is_arbitrage = 1) AS flagged,
  max((1 - (yes_price + no_price)) * 100) FILTER (WHERE is_arbitrage = 1) AS best_profit_pct,
  min(retrieve_time) FILTER (WHERE is_arbitrage = 1) AS first_flagged,
  max(retrieve_time) FILTER (WHERE is_arbitrage = 1) AS last_flagged
FROM arb GROUP BY question_id, market_id
