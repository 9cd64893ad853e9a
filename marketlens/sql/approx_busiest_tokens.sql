SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, token_id) AS INTEGER) AS rank, token_id, count(*) AS requests
FROM book_snapshots GROUP BY token_id ORDER BY rank LIMIT 10
