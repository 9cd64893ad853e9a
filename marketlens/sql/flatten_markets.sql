SELECT page_id, position, question_id, nullif(question, '') AS question,
  CASE WHEN len(tokens) > 0 THEN array_to_string(list_transform(tokens, lambda t: coalesce(t.outcome, 'N/A')), ', ') END AS token_outcome,
  CASE WHEN len(tokens) > 0 THEN array_to_string(list_transform(tokens, lambda t: coalesce(CAST(t.price AS VARCHAR), 'N/A')), ', ') END AS token_price,
  CASE WHEN len(tokens) > 0 THEN array_to_string(list_transform(tokens, lambda t: coalesce(t.token_id, 'N/A')), ', ') END AS token_token_id,
  CASE WHEN len(tokens) > 0 THEN array_to_string(list_transform(tokens, lambda t: CASE WHEN t.winner THEN 'True' WHEN NOT t.winner THEN 'False' ELSE 'N/A' END), ', ') END AS token_winner
FROM entries
