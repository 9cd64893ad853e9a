SELECT 'market_pages' AS table_name, (SELECT count(*) FROM market_pages) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM market_pages)) AS distinct_rows,
  (SELECT count(*) FROM market_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_pages)) AS repeats
UNION ALL
SELECT 'book_snapshots', (SELECT count(*) FROM book_snapshots), (SELECT count(*) FROM (SELECT DISTINCT * FROM book_snapshots)),
  (SELECT count(*) FROM book_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM book_snapshots))
UNION ALL
SELECT 'spot_depth', (SELECT count(*) FROM spot_depth), (SELECT count(*) FROM (SELECT DISTINCT * FROM spot_depth)),
  (SELECT count(*) FROM spot_depth) - (SELECT count(*) FROM (SELECT DISTINCT * FROM spot_depth))
