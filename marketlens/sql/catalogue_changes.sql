WITH dates AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS fetch_date FROM market_pages),
cal AS (SELECT fetch_date, lag(fetch_date) OVER (ORDER BY fetch_date) AS prev_fetch FROM dates),
l AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS fetch_date, question_id FROM entries WHERE question_id IS NOT NULL)
SELECT c.fetch_date,
  (SELECT count(*) FROM l WHERE l.fetch_date = c.fetch_date) AS listed,
  (SELECT count(*) FROM l WHERE l.fetch_date = c.fetch_date
     AND (c.prev_fetch IS NULL OR l.question_id NOT IN (SELECT question_id FROM l p WHERE p.fetch_date = c.prev_fetch))) AS added,
  (SELECT count(*) FROM l p WHERE p.fetch_date = c.prev_fetch
     AND p.question_id NOT IN (SELECT question_id FROM l WHERE l.fetch_date = c.fetch_date)) AS removed
FROM cal c
