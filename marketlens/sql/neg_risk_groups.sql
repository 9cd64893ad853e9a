WITH members AS (SELECT question_id, neg_risk_market_id FROM markets WHERE neg_risk AND neg_risk_market_id IS NOT NULL),
sizes AS (SELECT neg_risk_market_id, count(*) AS n_members FROM members GROUP BY 1),
per_member AS (
  SELECT m.neg_risk_market_id, a.retrieve_time, a.question_id, min(a.ask_price) FILTER (WHERE lower(a.outcome) = 'yes') AS yes_ask
  FROM asks a JOIN members m USING (question_id) GROUP BY ALL)
SELECT p.neg_risk_market_id, p.retrieve_time, s.n_members, count(p.yes_ask) AS priced, sum(p.yes_ask) AS yes_ask_sum,
  count(p.yes_ask) = s.n_members AS complete
FROM per_member p JOIN sizes s USING (neg_risk_market_id) GROUP BY p.neg_risk_market_id, p.retrieve_time, s.n_members
