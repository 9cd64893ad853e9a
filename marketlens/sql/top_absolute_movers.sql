WITH recent AS (
  SELECT * FROM tracker WHERE retrieve_time IN (SELECT DISTINCT retrieve_time FROM tracker ORDER BY 1 DESC LIMIT 2)),
l AS (
  SELECT *, lag(list_price) OVER (PARTITION BY token_id ORDER BY retrieve_time NULLS FIRST, market_id NULLS FIRST, asset_id NULLS FIRST) AS prev_list_price
  FROM recent),
m AS (
  SELECT question_id, question, token_id, tags, outcome, list_price AS current_price, prev_list_price,
    list_price - prev_list_price AS price_change,
    CASE WHEN prev_list_price <> 0 THEN (list_price - prev_list_price) / prev_list_price * 100 END AS pct_change,
    market_id, asset_id, retrieve_time
  FROM l WHERE list_price IS NOT NULL AND prev_list_price IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY abs(price_change) DESC, token_id, market_id, asset_id, retrieve_time) AS INTEGER) AS rank, *
FROM m ORDER BY rank LIMIT 5
