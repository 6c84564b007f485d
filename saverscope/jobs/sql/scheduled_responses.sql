SELECT * FROM feed_responses
WHERE feed IN ('fx_daily', 'gold_daily', 'index_daily', 'inflation', 'deposit')
