SELECT DISTINCT question_id, t.token_id AS token_id
FROM (SELECT question_id, unnest(tokens) AS t FROM markets
      WHERE accepting_orders AND list_bool_or(list_transform(tags, lambda x: lower(x) IN ('sports', 'bitcoin', 'crypto'))))
WHERE t.token_id IS NOT NULL AND t.token_id <> ''
