WITH resolved AS (SELECT question_id FROM markets WHERE list_bool_or(list_transform(tokens, lambda t: coalesce(t.winner, false)))),
last AS (
  SELECT question_id, token_id, arg_max(list_price, (retrieve_time, asset_id, market_id)) AS mid,
    arg_max(winner, (retrieve_time, asset_id, market_id)) AS winner
  FROM tracker WHERE list_price IS NOT NULL AND question_id IN (SELECT question_id FROM resolved)
  GROUP BY question_id, token_id)
SELECT CAST(least(floor(mid * 10), 9) AS INTEGER) AS bucket, count(*) AS tokens, count(*) FILTER (WHERE winner) AS winners,
  count(*) FILTER (WHERE winner) / count(*) AS win_rate, avg(mid) AS mean_mid
FROM last GROUP BY 1
