WITH expected AS (
  SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date, t.token_id AS token_id
  FROM (SELECT fetched_at, unnest(tokens) AS t FROM entries
        WHERE accepting_orders AND regexp_full_match(end_date_iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
          AND epoch_us(try_strptime(end_date_iso, '%Y-%m-%dT%H:%M:%SZ')) >= epoch_us(fetched_at)
          AND len(list_filter(tags, lambda x: lower(x) IN ('sports', 'bitcoin', 'crypto'))) > 0)
  WHERE t.token_id <> ''
),
asked AS (
  SELECT CAST(make_timestamp(retrieve_time * 1000000) AS DATE) AS run_date, token_id, bool_or(status = 200) AS answered
  FROM book_snapshots GROUP BY ALL
),
tokens_of_day AS (
  SELECT coalesce(e.run_date, a.run_date) AS run_date, e.token_id IS NOT NULL AS expected, a.answered
  FROM expected e FULL JOIN asked a ON e.run_date = a.run_date AND e.token_id = a.token_id
)
SELECT run_date, count(*) FILTER (WHERE expected) AS expected, count(*) FILTER (WHERE expected AND answered) AS received,
  count(*) FILTER (WHERE expected AND NOT answered) AS failed, count(*) FILTER (WHERE expected AND answered IS NULL) AS missing,
  count(*) FILTER (WHERE NOT expected) AS unexpected
FROM (SELECT * FROM tokens_of_day UNION ALL
      SELECT DISTINCT CAST(fetched_at AS DATE), NULL, NULL FROM market_pages)
GROUP BY run_date
