WITH d AS (SELECT DISTINCT * FROM spot_depth),
lv AS (
  SELECT upper(trim(currency_pair)) AS currency_pair, retrieve_time, side, TRY_CAST(l[1] AS DOUBLE) AS price
  FROM (SELECT *, 'bid' AS side, unnest(bids) AS l FROM d UNION ALL SELECT *, 'ask' AS side, unnest(asks) AS l FROM d))
SELECT currency_pair, retrieve_time, side, price, count(*) AS n FROM lv GROUP BY ALL HAVING count(*) > 1
