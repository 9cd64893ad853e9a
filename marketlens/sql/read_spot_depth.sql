WITH d AS (SELECT DISTINCT * FROM spot_depth)
SELECT currency_pair, retrieve_time, last_update_id, side, CAST(position AS INTEGER) AS position,
  TRY_CAST(lv[1] AS DOUBLE) AS price, TRY_CAST(lv[2] AS DOUBLE) AS volume
FROM (SELECT *, 'bid' AS side, unnest(bids) AS lv, generate_subscripts(bids, 1) AS position FROM d
      UNION ALL
      SELECT *, 'ask' AS side, unnest(asks) AS lv, generate_subscripts(asks, 1) AS position FROM d)
