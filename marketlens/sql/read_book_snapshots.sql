SELECT DISTINCT token_id, retrieve_time, market, asset_id, timestamp, hash, bids, asks, landed_at
FROM book_snapshots WHERE status = 200
