WITH cells AS (
  SELECT 'book_snapshots' AS table_name, 'timestamp' AS column_name, timestamp AS v FROM book_snapshots
  UNION ALL SELECT 'book_snapshots', 'retrieve_time', CAST(retrieve_time AS VARCHAR) FROM book_snapshots
  UNION ALL SELECT 'spot_depth', 'retrieve_time', CAST(retrieve_time AS VARCHAR) FROM spot_depth
  UNION ALL SELECT 'spot_depth', 'last_update_id', CAST(last_update_id AS VARCHAR) FROM spot_depth),
d AS (SELECT table_name, column_name, CASE WHEN regexp_full_match(v, '[0-9]+') THEN coalesce(nullif(ltrim(v, '0'), ''), '0') END AS digits FROM cells)
SELECT table_name, column_name,
  CASE WHEN coalesce(max(length(digits) > 38), false) THEN NULL ELSE max(TRY_CAST(CASE WHEN length(digits) <= 38 THEN digits END AS DECIMAL(38,0))) END AS max_value,
  coalesce(max(length(digits) > 38), false) OR coalesce(max(TRY_CAST(CASE WHEN length(digits) <= 38 THEN digits END AS DECIMAL(38,0)) > 9223372036854775807), false) AS overflow
FROM d GROUP BY 1, 2
