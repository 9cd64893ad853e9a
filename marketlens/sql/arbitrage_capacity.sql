WITH resting AS (
  SELECT *, max(orderbook_timestamp) OVER (PARTITION BY question_id, market_id, retrieve_time, token_id) AS newest FROM levels
),
legs AS (
  SELECT a.question_id, a.market_id, a.retrieve_time, lower(r.outcome) = lower(a.outcomes[2]) AS yes, r.price, sum(r.shares) AS shares
  FROM arb a JOIN resting r ON r.question_id = a.question_id AND r.retrieve_time = a.retrieve_time
    AND r.market_id IS NOT DISTINCT FROM a.market_id
  WHERE a.is_arbitrage = 1 AND lower(r.side) = 'ask' AND r.shares > 0 AND r.orderbook_timestamp = r.newest
    AND lower(r.outcome) IN (lower(a.outcomes[1]), lower(a.outcomes[2]))
  GROUP BY ALL
),
steps AS (
  SELECT *, sum(shares) OVER (PARTITION BY question_id, market_id, retrieve_time, yes ORDER BY price) AS upto FROM legs
),
bought AS (
  SELECT n.question_id, n.market_id, n.retrieve_time, n.price + y.price AS pair_cost,
    least(n.upto, y.upto) - greatest(n.upto - n.shares, y.upto - y.shares) AS pairs
  FROM steps n JOIN steps y ON n.question_id = y.question_id AND n.retrieve_time = y.retrieve_time
    AND n.market_id IS NOT DISTINCT FROM y.market_id AND NOT n.yes AND y.yes
  WHERE least(n.upto, y.upto) > greatest(n.upto - n.shares, y.upto - y.shares) AND n.price + y.price < 1 - 1e-9
)
SELECT a.question_id, a.market_id, a.retrieve_time, coalesce(sum(b.pairs), 0) AS pairs,
  coalesce(sum(b.pairs * b.pair_cost), 0) AS cost, coalesce(sum(b.pairs), 0) - coalesce(sum(b.pairs * b.pair_cost), 0) AS profit
FROM arb a LEFT JOIN bought b ON b.question_id = a.question_id AND b.retrieve_time = a.retrieve_time
  AND b.market_id IS NOT DISTINCT FROM a.market_id
WHERE a.is_arbitrage = 1
GROUP BY ALL
