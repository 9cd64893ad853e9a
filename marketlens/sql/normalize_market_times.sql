SELECT page_id, position, question_id,
  CASE WHEN regexp_full_match(accepting_order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
         THEN epoch_us(try_strptime(substr(accepting_order_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S')) // 1000000
       WHEN regexp_full_match(accepting_order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN epoch_us(try_strptime(accepting_order_timestamp, '%Y-%m-%d')) // 1000000 END AS accepting_order_timestamp,
  CASE WHEN regexp_full_match(end_date_iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
         THEN epoch_us(try_strptime(substr(end_date_iso, 1, 19), '%Y-%m-%dT%H:%M:%S')) // 1000000
       WHEN regexp_full_match(end_date_iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN epoch_us(try_strptime(end_date_iso, '%Y-%m-%d')) // 1000000 END AS end_date_iso
FROM entries
