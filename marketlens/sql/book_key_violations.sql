SELECT token_id, timestamp_unix, side, count(*) AS n, count(DISTINCT retrieve_time) AS runs
FROM norm_books WHERE timestamp_unix IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1 OR token_id IS NULL OR timestamp_unix IS NULL OR side IS NULL
