SELECT CAST(fetched_at AS DATE) AS fetch_date, question_id, count(*) AS n
FROM entries GROUP BY 1, 2 HAVING count(*) > 1 OR question_id IS NULL
