SELECT question_id, question FROM markets
WHERE accepting_orders AND list_bool_or(list_transform(tags, lambda t: lower(t) IN ('sports', 'bitcoin', 'crypto')))
