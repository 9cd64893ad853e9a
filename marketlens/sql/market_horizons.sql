SELECT question_id, question,
  CASE WHEN lower(question) LIKE '%up or down%' OR lower(question) LIKE '%purchase bitcoin%' THEN 'Ignore'
       WHEN floor((end_date_iso - 1796040000) / 86400) < 7 THEN 'Short-term'
       WHEN floor((end_date_iso - 1796040000) / 86400) <= 30 THEN 'Medium-term'
       ELSE 'Long-term' END AS time_frame
FROM markets
