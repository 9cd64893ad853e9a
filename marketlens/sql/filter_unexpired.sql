SELECT page_id, position, question_id FROM entries
WHERE regexp_full_match(end_date_iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
  AND epoch(try_strptime(end_date_iso, '%Y-%m-%dT%H:%M:%SZ')) >= 1796040000
