SELECT question_id, CAST(pos AS INTEGER) AS position, t.token_id AS token_id, t.outcome AS outcome, t.price AS price, t.winner AS winner
FROM (SELECT question_id, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS pos FROM markets)
