WITH d AS (
  SELECT DISTINCT question, tags, market_end_date FROM levels
  WHERE retrieve_time = (SELECT max(retrieve_time) FROM levels) AND epoch(market_end_date) > 1796040000)
SELECT question, t.tag AS tag, market_end_date, (epoch(market_end_date) - 1796040000) / 3600.0 AS hours_until_close
FROM d, LATERAL (SELECT unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS tag) t
