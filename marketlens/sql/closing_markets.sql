WITH d AS (
  SELECT DISTINCT question, tags, market_end_date FROM levels
  WHERE retrieve_time = (SELECT max(retrieve_time) FROM levels) AND epoch(market_end_date) > 1796040000)
SELECT CAST(row_number() OVER (ORDER BY market_end_date, question, CAST(tags AS VARCHAR)) AS INTEGER) AS rank,
  question, tags, market_end_date, (epoch(market_end_date) - 1796040000) / 3600.0 AS hours_until_close
FROM d
