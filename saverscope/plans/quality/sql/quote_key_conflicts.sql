SELECT base_currency, target_currency, rate_date, count(*) AS row_count,
       count(DISTINCT quote_id) AS quote_count,
       count(DISTINCT quote_id) FILTER (copies > 1) AS repeated_ids,
       count(DISTINCT rate) AS distinct_rates, min(rate) AS min_rate, max(rate) AS max_rate,
       count(DISTINCT rate) > 1 AS is_conflict
FROM (SELECT *, count(*) OVER (PARTITION BY quote_id) AS copies FROM fx_quotes)
WHERE rate_date IS NOT NULL
GROUP BY base_currency, target_currency, rate_date
HAVING count(*) > 1
