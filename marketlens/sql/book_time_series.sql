SELECT token_id, make_timestamp(timestamp_unix * 1000000) AS book_time, max(retrieve_time) AS retrieve_time,
  max(list_max(list_transform(kept, lambda e: CAST(e.key AS DOUBLE)))) FILTER (WHERE side = 'bid' AND len(kept) > 0) AS best_bid,
  min(list_min(list_transform(kept, lambda e: CAST(e.key AS DOUBLE)))) FILTER (WHERE side = 'ask' AND len(kept) > 0) AS best_ask,
  sum(list_sum(list_transform(kept, lambda e: e.value))) FILTER (WHERE side = 'bid' AND len(kept) > 0) AS bid_shares,
  sum(list_sum(list_transform(kept, lambda e: e.value))) FILTER (WHERE side = 'ask' AND len(kept) > 0) AS ask_shares,
  (max(list_max(list_transform(kept, lambda e: CAST(e.key AS DOUBLE)))) FILTER (WHERE side = 'bid' AND len(kept) > 0)
   + min(list_min(list_transform(kept, lambda e: CAST(e.key AS DOUBLE)))) FILTER (WHERE side = 'ask' AND len(kept) > 0)) / 2 AS mid
FROM books GROUP BY token_id, timestamp_unix
