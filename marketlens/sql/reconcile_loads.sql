WITH market_fates AS (
  SELECT 'markets' AS "table", CASE
      WHEN NOT coalesce(regexp_full_match(end_date_iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'), false)
        OR try_strptime(end_date_iso, '%Y-%m-%dT%H:%M:%SZ') IS NULL THEN 'bad_end_date'
      WHEN epoch_us(try_strptime(end_date_iso, '%Y-%m-%dT%H:%M:%SZ')) < epoch_us(fetched_at) THEN 'expired'
      WHEN coalesce(len(list_filter(tokens, lambda t: t.token_id IS NULL OR t.token_id <> '')), 0) = 0 THEN 'no_tokens'
      WHEN coalesce(question_id, '') = '' THEN 'no_id' ELSE 'accepted' END AS outcome
  FROM entries
),
book_fates AS (
  SELECT 'books' AS "table", CASE WHEN b.status IS DISTINCT FROM 200 THEN 'failed'
      WHEN NOT coalesce(regexp_full_match(b.timestamp, '[0-9]+'), false) AND coalesce(len(list_filter(
        list_concat(coalesce(b.bids, []), coalesce(b.asks, [])), lambda l: regexp_full_match(l.timestamp, '[0-9]+'))), 0) = 0
      THEN 'no_time' ELSE 'accepted' END AS outcome
  FROM book_snapshots b, (VALUES ('bid'), ('ask')) AS s(side)
),
spot_fates AS (
  SELECT 'spot' AS "table", CASE WHEN price IS NULL THEN 'bad_price' ELSE 'accepted' END AS outcome FROM spot_levels
),
landed AS (
  SELECT "table", outcome, count(*) AS records
  FROM (SELECT * FROM market_fates UNION ALL SELECT * FROM book_fates UNION ALL SELECT * FROM spot_fates) GROUP BY ALL
),
stored AS (
  SELECT 'markets' AS "table", count(*) AS records FROM markets
  UNION ALL SELECT 'books', count(*) FROM books
  UNION ALL SELECT 'spot', count(*) FROM spot
)
SELECT * FROM (
  SELECT * FROM landed WHERE outcome <> 'accepted'
  UNION ALL SELECT "table", 'stored', records FROM stored
  UNION ALL SELECT l."table", 'replaced', l.records - s.records FROM landed l JOIN stored s USING ("table") WHERE outcome = 'accepted')
WHERE records > 0
