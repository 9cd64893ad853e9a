WITH asked AS (SELECT token_id, retrieve_time, bool_or(status = 200) AS answered FROM book_snapshots GROUP BY ALL),
gaps AS (
  SELECT token_id, retrieve_time, lag(retrieve_time) OVER (PARTITION BY token_id ORDER BY retrieve_time) AS last
  FROM asked WHERE answered
)
SELECT token_id, make_timestamp(last * 1000000) AS last_book, make_timestamp(retrieve_time * 1000000) AS next_book,
  (retrieve_time - last) / 3600 AS hours,
  (SELECT count(*) FROM asked a WHERE a.token_id = g.token_id AND a.retrieve_time > g.last AND a.retrieve_time < g.retrieve_time) AS failed_runs
FROM gaps g WHERE retrieve_time - last > 86400
