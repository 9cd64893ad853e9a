WITH f AS (
  SELECT question_id, question, tags, yes_price, no_price, (1 - (yes_price + no_price)) * 100 AS guaranteed_profit_percentage
  FROM arb WHERE retrieve_time = (SELECT max(retrieve_time) FROM arb) AND is_arbitrage = 1)
SELECT CAST(row_number() OVER (ORDER BY guaranteed_profit_percentage DESC, question_id) AS INTEGER) AS rank, * FROM f
