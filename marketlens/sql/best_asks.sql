SELECT question_id, question, tags, outcome, winner, token_id, market_id, asset_id, retrieve_time, market_end_date, outcomes, ask_price FROM asks
