SELECT DISTINCT tag FROM (
  SELECT unnest(tags) AS tag FROM levels
  WHERE retrieve_time = (SELECT max(retrieve_time) FROM levels) AND epoch(market_end_date) > 1796040000)
WHERE tag IS NOT NULL
