WITH quotes AS (
  SELECT t.retrieve_time, CAST(l.market_end_date AS DATE) AS end_date,
    CAST(replace(regexp_extract(t.question, '(?i)price of bitcoin be (less|greater) than \$([0-9][0-9,]*(?:\.[0-9]+)?)(k?)', 2), ',', '') AS DOUBLE)
      * CASE WHEN regexp_extract(t.question, '(?i)price of bitcoin be (less|greater) than \$([0-9][0-9,]*(?:\.[0-9]+)?)(k?)', 3) = '' THEN 1 ELSE 1000 END AS target,
    CASE WHEN lower(regexp_extract(t.question, '(?i)price of bitcoin be (less|greater) than \$([0-9][0-9,]*(?:\.[0-9]+)?)(k?)', 1)) = 'greater'
      THEN t.list_price ELSE 1 - t.list_price END AS above
  FROM tracker t JOIN listed l ON l.question_id = t.question_id AND l.token_id = t.token_id
  WHERE lower(t.outcome) = 'yes' AND t.list_price IS NOT NULL
    AND regexp_matches(t.question, '(?i)price of bitcoin be (less|greater) than \$[0-9]')
),
means AS (SELECT retrieve_time, end_date, target, count(*) AS quotes, avg(above) AS chance FROM quotes GROUP BY ALL),
targets AS (
  SELECT *, sum(quotes) OVER w AS n, sum(quotes * chance) OVER w AS total
  FROM means WINDOW w AS (PARTITION BY retrieve_time, end_date ORDER BY target)
),
-- The closest falling curve is, at each target, the least over starts i of the greatest mean of a run from i that holds it.
runs AS (
  SELECT k.retrieve_time, k.end_date, k.target, i.target AS first,
    max((j.total - i.total + i.quotes * i.chance) / (j.n - i.n + i.quotes)) AS highest
  FROM targets k JOIN targets i ON i.retrieve_time = k.retrieve_time AND i.end_date = k.end_date AND i.target <= k.target
  JOIN targets j ON j.retrieve_time = k.retrieve_time AND j.end_date = k.end_date AND j.target >= k.target
  GROUP BY ALL
)
SELECT t.retrieve_time, t.end_date, t.target, t.quotes, t.chance, min(r.highest) AS curve
FROM targets t JOIN runs r USING (retrieve_time, end_date, target)
GROUP BY ALL
