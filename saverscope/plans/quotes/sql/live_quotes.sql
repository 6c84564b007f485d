SELECT DISTINCT * FROM fx_quotes WHERE rate > 0 AND rate_date = fetched_at::DATE
