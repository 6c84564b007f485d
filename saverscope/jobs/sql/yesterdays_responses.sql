SELECT * FROM feed_responses
WHERE feed IN ('fx_daily', 'gold_daily', 'index_daily')
  AND request_date = (SELECT max(fetched_at)::DATE - 1 FROM feed_responses)
