WITH ev AS (
  SELECT 'market_pages' AS table_name, epoch_us(fetched_at) AS event_us, epoch_us(landed_at) AS landed_us FROM market_pages
  UNION ALL
  SELECT 'book_snapshots', CASE WHEN regexp_full_match(timestamp, '[0-9]+') THEN CAST(timestamp AS BIGINT) * 1000 ELSE retrieve_time * 1000000 END,
    epoch_us(landed_at) FROM book_snapshots
  UNION ALL
  SELECT 'spot_depth', retrieve_time * 1000000, epoch_us(landed_at) FROM spot_depth)
SELECT table_name, CAST(make_timestamp(event_us) AS DATE) AS event_date, count(*) AS rows,
  count(*) FILTER (WHERE landed_us - event_us > 3600000000) AS late,
  CAST(trunc(max(landed_us - event_us) / 1000000) AS BIGINT) AS max_lag_seconds
FROM ev GROUP BY 1, 2
