SELECT page_id, position, question_id FROM entries
WHERE len(list_filter(tokens, lambda t: t.token_id IS NULL OR t.token_id <> '')) > 0
