WITH runs AS (SELECT DISTINCT question_id, retrieve_time FROM tracker),
per_token AS (SELECT question_id, retrieve_time, token_id, avg(list_price) AS mid FROM tracker WHERE list_price IS NOT NULL GROUP BY ALL),
per_run AS (SELECT question_id, retrieve_time, count(*) AS two_sided, sum(mid) AS prob_sum FROM per_token GROUP BY ALL),
lst AS (SELECT question_id, CAST(len(list_distinct(list_filter(list_transform(tokens, lambda t: t.token_id), lambda x: x IS NOT NULL AND x <> ''))) AS BIGINT) AS n_listed FROM markets)
SELECT r.question_id, r.retrieve_time, coalesce(p.two_sided, 0) AS two_sided, l.n_listed, p.prob_sum,
  coalesce(p.two_sided, 0) = l.n_listed AS complete
FROM runs r LEFT JOIN per_run p USING (question_id, retrieve_time) LEFT JOIN lst l USING (question_id)
