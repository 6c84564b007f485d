SELECT coalesce(day::VARCHAR, 'all') AS period, count(*) AS row_count,
       count(DISTINCT (base_currency, target_currency)) AS pairs,
       count(DISTINCT (base_currency, target_currency, rate_date))
           FILTER (rate_date IS NOT NULL) AS keys,
       count(DISTINCT quote_id) AS quotes
FROM (SELECT *, fetched_at::DATE AS day FROM fx_quotes)
GROUP BY ROLLUP (day)
