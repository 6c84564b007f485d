SELECT * FROM fx_quotes
WHERE rate IS NOT NULL AND rate_date IS NOT NULL AND length(base_currency) <= 3
  AND length(target_currency) <= 10 AND coalesce(length(source), 0) <= 50
