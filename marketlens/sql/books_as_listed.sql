WITH series AS (
  SELECT token_id, make_timestamp(timestamp_unix * 1000000) AS book_time,
    max(list_max(list_transform(kept, lambda k: CAST(k.key AS DOUBLE)))) FILTER (WHERE side = 'bid') AS best_bid,
    min(list_min(list_transform(kept, lambda k: CAST(k.key AS DOUBLE)))) FILTER (WHERE side = 'ask') AS best_ask
  FROM books WHERE timestamp_unix < 9000000000000 GROUP BY token_id, timestamp_unix
),
listings AS (
  SELECT DISTINCT ON (page_id, position, token_id) *
  FROM (SELECT *, t.token_id AS token_id, t.outcome AS outcome
        FROM (SELECT *, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS pos FROM entries))
  WHERE token_id <> ''
  ORDER BY page_id, position, token_id, pos
)
SELECT s.token_id, s.book_time, l.fetched_at AS listed_at, l.question_id, l.question, l.outcome, l.tags, l.end_date_iso,
  l.accepting_orders, l.closed, s.best_bid, s.best_ask, (s.best_bid + s.best_ask) / 2 AS mid
FROM series s JOIN listings l ON l.token_id = s.token_id AND epoch_us(l.fetched_at) <= epoch_us(s.book_time)
QUALIFY row_number() OVER (PARTITION BY s.token_id, s.book_time ORDER BY l.fetched_at DESC, l.page_id DESC, l.position DESC) = 1
