WITH asked AS (
  SELECT question_id, trim(regexp_replace(lower(question), '[\s\x{00a0}\x{2000}-\x{200a}\x{3000}]+', ' ', 'g')) AS asked,
    CAST(make_timestamp(end_date_iso * 1000000) AS DATE) AS ends,
    list_sort(list_distinct(list_transform(tokens, lambda t: trim(regexp_replace(lower(t.outcome), '\s+', ' ', 'g'))))) AS outcomes
  FROM markets
  WHERE question IS NOT NULL AND question_id IS NOT NULL AND len(list_filter(tokens, lambda t: t.outcome IS NULL)) = 0
),
members AS (SELECT *, min(question_id) OVER (PARTITION BY asked, ends, outcomes) AS group_id FROM asked),
cheapest AS (
  SELECT m.group_id, len(m.outcomes) AS n, a.retrieve_time, a.question_id, a.token_id, a.outcome, a.ask_price
  FROM asks a JOIN members m USING (question_id) WHERE a.ask_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.group_id, a.retrieve_time, trim(regexp_replace(lower(a.outcome), '\s+', ' ', 'g'))
                             ORDER BY a.ask_price, a.question_id, a.token_id) = 1
),
sets AS (
  SELECT group_id, retrieve_time, sum(ask_price) AS cost FROM cheapest
  GROUP BY group_id, retrieve_time, n HAVING count(*) = n AND count(DISTINCT question_id) > 1 AND sum(ask_price) < 1 - 1e-9
)
SELECT group_id, retrieve_time, question_id, token_id, outcome, ask_price, cost, 1 - cost AS profit
FROM sets JOIN cheapest USING (group_id, retrieve_time)
