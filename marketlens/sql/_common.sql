entries AS (
  SELECT page_id, fetched_at, landed_at, position, e.*
  FROM (SELECT page_id, fetched_at, landed_at, unnest(data) AS e,
               CAST(generate_subscripts(data, 1) AS INTEGER) AS position
        FROM market_pages)
),
stored_entries AS (
  SELECT * FROM entries
  WHERE regexp_full_match(end_date_iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    AND epoch_us(try_strptime(end_date_iso, '%Y-%m-%dT%H:%M:%SZ')) >= epoch_us(fetched_at)
    AND len(list_filter(tokens, lambda t: t.token_id IS NULL OR t.token_id <> '')) > 0
    AND question_id IS NOT NULL
),
markets AS (
  SELECT
    nullif(question_id, '') AS question_id, nullif(condition_id, '') AS condition_id,
    nullif(question, '') AS question, nullif(description, '') AS description,
    nullif(market_slug, '') AS market_slug, nullif(fpmm, '') AS fpmm,
    nullif(game_start_time, '') AS game_start_time, nullif(icon, '') AS icon,
    nullif(image, '') AS image, nullif(neg_risk_market_id, '') AS neg_risk_market_id,
    nullif(neg_risk_request_id, '') AS neg_risk_request_id,
    nullif(array_to_string(list_transform(tokens, lambda t: coalesce(t.outcome, 'N/A')), ', '), '') AS token_outcome,
    nullif(array_to_string(list_transform(tokens, lambda t: coalesce(CAST(t.price AS VARCHAR), 'N/A')), ', '), '') AS token_price,
    nullif(array_to_string(list_transform(tokens, lambda t: coalesce(t.token_id, 'N/A')), ', '), '') AS token_token_id,
    nullif(array_to_string(list_transform(tokens, lambda t: CASE WHEN t.winner THEN 'True' WHEN NOT t.winner THEN 'False' ELSE 'N/A' END), ', '), '') AS token_winner,
    accepting_orders, active, archived, closed, enable_order_book, is_50_50_outcome, neg_risk,
    notifications_enabled,
    CASE WHEN regexp_full_match(accepting_order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
           THEN epoch_us(try_strptime(substr(accepting_order_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S')) // 1000000
         WHEN regexp_full_match(accepting_order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN epoch_us(try_strptime(accepting_order_timestamp, '%Y-%m-%d')) // 1000000 END AS accepting_order_timestamp,
    CASE WHEN regexp_full_match(end_date_iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
           THEN epoch_us(try_strptime(substr(end_date_iso, 1, 19), '%Y-%m-%dT%H:%M:%S')) // 1000000
         WHEN regexp_full_match(end_date_iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN epoch_us(try_strptime(end_date_iso, '%Y-%m-%d')) // 1000000 END AS end_date_iso,
    maker_base_fee, taker_base_fee, minimum_order_size, seconds_delay,
    CAST(minimum_tick_size AS FLOAT) AS minimum_tick_size, tags, tokens, nullif(rewards, '') AS rewards
  FROM stored_entries
  QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
),
norm_books AS (
  SELECT token_id, market AS market_id, asset_id,
    CAST(round_even(CAST(coalesce(
      list_min(list_transform(list_concat(coalesce(bids, []), coalesce(asks, [])),
               lambda l: CASE WHEN regexp_full_match(l.timestamp, '[0-9]+') THEN CAST(l.timestamp AS DECIMAL(20,0)) END)),
      CASE WHEN regexp_full_match(timestamp, '[0-9]+') THEN CAST(timestamp AS DECIMAL(20,0)) END) AS DOUBLE) / 1000, 0) AS BIGINT) AS timestamp_unix,
    retrieve_time, hash, landed_at, s.side AS side, s.lv AS lv
  FROM (SELECT *, unnest([{'side': 'bid', 'lv': bids}, {'side': 'ask', 'lv': asks}]) AS s
        FROM book_snapshots WHERE status = 200)
),
book_levels AS (
  SELECT * EXCLUDE (lv),
    list_filter(list_transform(coalesce(lv, []), lambda l, i: {'key': CAST(TRY_CAST(l.price AS DOUBLE) AS VARCHAR), 'i': i, 'value': TRY_CAST(l.size AS DOUBLE)}),
                lambda e: e.key IS NOT NULL) AS ents
  FROM norm_books WHERE timestamp_unix IS NOT NULL
),
books AS (
  SELECT token_id, market_id, asset_id, timestamp_unix, retrieve_time, side, hash, landed_at,
    list_filter(ents, lambda e, i: NOT coalesce(list_bool_or(list_transform(ents[i+1:], lambda o: o.key = e.key)), false)) AS kept
  FROM book_levels
  QUALIFY row_number() OVER (PARTITION BY token_id, timestamp_unix, side
                             ORDER BY retrieve_time DESC, landed_at DESC, hash DESC NULLS LAST,
                                      market_id DESC NULLS LAST, asset_id DESC NULLS LAST,
                                      len(list_filter(ents, lambda e, i: NOT coalesce(list_bool_or(list_transform(ents[i+1:], lambda o: o.key = e.key)), false))) DESC) = 1
),
listed AS (
  SELECT DISTINCT ON (question_id, token_id) question_id, question, tags,
    make_timestamp(end_date_iso * 1000000) AS market_end_date, t.token_id AS token_id, t.outcome AS outcome, t.winner AS winner
  FROM (SELECT *, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS pos FROM markets)
  WHERE t.token_id IS NOT NULL AND t.token_id <> ''
  ORDER BY question_id, token_id, pos
),
levels AS (
  SELECT l.question_id, l.question, l.tags, l.outcome, l.winner, l.token_id, b.market_id, b.asset_id,
    make_timestamp(b.timestamp_unix * 1000000) AS orderbook_timestamp,
    make_timestamp(b.retrieve_time * 1000000) AS retrieve_time, l.market_end_date, b.side,
    CAST(k.key AS DOUBLE) AS price, k.value AS shares
  FROM (SELECT *, unnest(kept) AS k FROM books) b JOIN listed l ON l.token_id = b.token_id
),
tracker AS (
  SELECT question_id, question, tags, outcome, winner, token_id, market_id, asset_id, retrieve_time,
    min(price) FILTER (WHERE lower(side) = 'ask') AS ask_price,
    max(price) FILTER (WHERE lower(side) = 'bid') AS bid_price,
    min(price) FILTER (WHERE lower(side) = 'ask') - max(price) FILTER (WHERE lower(side) = 'bid') AS market_spread,
    sum(shares) FILTER (WHERE lower(side) = 'bid') AS bid_shares,
    sum(shares) FILTER (WHERE lower(side) = 'ask') AS ask_shares,
    (min(price) FILTER (WHERE lower(side) = 'ask') + max(price) FILTER (WHERE lower(side) = 'bid')) / 2 AS list_price
  FROM levels
  GROUP BY ALL
),
osets AS (
  SELECT question_id, question, retrieve_time, list_sort(list_distinct(list(outcome))) AS outcomes
  FROM levels GROUP BY question_id, question, retrieve_time
),
asks AS (
  SELECT g.*, o.outcomes FROM (
    SELECT question_id, question, tags, outcome, winner, token_id, market_id, asset_id, retrieve_time, market_end_date,
      min(price) FILTER (WHERE lower(side) = 'ask') AS ask_price
    FROM levels GROUP BY ALL) g
  JOIN osets o USING (question_id, question, retrieve_time)
),
arb AS (
  SELECT question_id, question, tags, market_id, retrieve_time, market_end_date, outcomes,
    max(ask_price) FILTER (WHERE lower(outcome) = lower(outcomes[2])) AS yes_price,
    max(ask_price) FILTER (WHERE lower(outcome) = lower(outcomes[1])) AS no_price,
    count(*) FILTER (WHERE lower(outcome) = lower(outcomes[2])) AS yes_instances,
    count(*) FILTER (WHERE lower(outcome) = lower(outcomes[1])) AS no_instances,
    CAST(CASE WHEN max(ask_price) FILTER (WHERE lower(outcome) = lower(outcomes[2]))
                 + max(ask_price) FILTER (WHERE lower(outcome) = lower(outcomes[1])) < 1 THEN 1 ELSE 0 END AS INTEGER) AS is_arbitrage
  FROM asks WHERE len(outcomes) <= 2
  GROUP BY question_id, question, tags, market_id, retrieve_time, market_end_date, outcomes
),
spot_levels AS (
  SELECT upper(trim(currency_pair)) AS currency_pair, retrieve_time, last_update_id, landed_at, side, position,
    TRY_CAST(lv[1] AS DOUBLE) AS price, TRY_CAST(lv[2] AS DOUBLE) AS volume
  FROM (SELECT *, 'bid' AS side, unnest(bids) AS lv, generate_subscripts(bids, 1) AS position FROM spot_depth
        UNION ALL
        SELECT *, 'ask' AS side, unnest(asks) AS lv, generate_subscripts(asks, 1) AS position FROM spot_depth)
),
spot AS (
  SELECT currency_pair, retrieve_time, side, price, volume FROM spot_levels
  WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY currency_pair, retrieve_time, side, price
                             ORDER BY landed_at DESC, last_update_id DESC, position DESC) = 1
),
spot_mids AS (
  SELECT currency_pair, make_timestamp(retrieve_time * 1000000) AS orderbook_ts,
    CAST(round(CAST((min(price) FILTER (WHERE side = 'ask') + max(price) FILTER (WHERE side = 'bid')) / 2 AS DECIMAL(20,6)), 2) AS DOUBLE) AS price
  FROM spot GROUP BY currency_pair, retrieve_time
)
