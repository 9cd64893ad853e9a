WITH terms AS (
  SELECT question_id, question, tokens,
    coalesce(list_sum(list_transform(json_extract(rewards, '$.rates[*].rewards_daily_rate'),
      lambda x: CASE WHEN json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(x AS DOUBLE) ELSE 0 END)), 0) AS daily_reward,
    CASE WHEN json_type(rewards, '$.min_size') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(rewards, '$.min_size') AS DOUBLE) ELSE 0 END AS min_size,
    CASE WHEN json_type(rewards, '$.max_spread') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(rewards, '$.max_spread') AS DOUBLE) ELSE 0 END AS max_spread
  FROM (SELECT * FROM markets WHERE json_valid(rewards) AND accepting_orders AND end_date_iso > 1796040000)
),
newest AS (
  SELECT token_id, side, kept FROM books WHERE retrieve_time = (SELECT max(retrieve_time) FROM books)
  QUALIFY timestamp_unix = max(timestamp_unix) OVER (PARTITION BY token_id)
),
mids AS (
  SELECT token_id, (max(CAST(k.key AS DOUBLE)) FILTER (WHERE side = 'bid') + min(CAST(k.key AS DOUBLE)) FILTER (WHERE side = 'ask')) / 2 AS mid
  FROM (SELECT token_id, side, unnest(kept) AS k FROM newest) GROUP BY token_id
),
competing AS (
  SELECT t.question_id, sum(CASE WHEN l.k.value >= t.min_size AND abs(CAST(l.k.key AS DOUBLE) - m.mid) * 100 <= t.max_spread + 1e-9
                                 THEN l.k.value ELSE 0 END) AS qualifying_shares
  FROM (SELECT DISTINCT question_id, min_size, max_spread, unnest(tokens).token_id AS token_id FROM terms) t
  JOIN mids m ON m.token_id = t.token_id AND m.mid IS NOT NULL AND t.token_id <> ''
  JOIN (SELECT token_id, unnest(kept) AS k FROM newest) l ON l.token_id = t.token_id
  GROUP BY t.question_id
)
SELECT question_id, question, daily_reward, min_size, max_spread, qualifying_shares, daily_reward / nullif(qualifying_shares, 0) AS reward_per_share
FROM terms LEFT JOIN competing USING (question_id) WHERE daily_reward > 0
