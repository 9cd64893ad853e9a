WITH b AS (
  SELECT token_id, timestamp_unix, side, kept, retrieve_time FROM books),
s AS (
  SELECT token_id, make_timestamp(timestamp_unix * 1000000) AS book_time,
    max(list_max(list_transform(kept, lambda e: CAST(e.key AS DOUBLE)))) FILTER (WHERE side = 'bid' AND len(kept) > 0) AS best_bid,
    min(list_min(list_transform(kept, lambda e: CAST(e.key AS DOUBLE)))) FILTER (WHERE side = 'ask' AND len(kept) > 0) AS best_ask
  FROM b GROUP BY token_id, timestamp_unix),
m AS (SELECT token_id, book_time, (best_bid + best_ask) / 2 AS mid FROM s WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL)
SELECT token_id, date_trunc('hour', book_time) AS hour_start, arg_min(mid, book_time) AS open, max(mid) AS high,
  min(mid) AS low, arg_max(mid, book_time) AS close, count(*) AS books
FROM m GROUP BY 1, 2
