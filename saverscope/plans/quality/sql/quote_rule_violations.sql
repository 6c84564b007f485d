WITH broken AS (
    SELECT *, 'rate' AS column_name, 'not_null' AS rule FROM fx_quotes WHERE rate IS NULL
    UNION ALL SELECT *, 'rate_date', 'not_null' FROM fx_quotes WHERE rate_date IS NULL
    UNION ALL SELECT *, 'base_currency', 'accepted_values' FROM fx_quotes
              WHERE base_currency NOT IN ('USD', 'GBP', 'EUR')
    UNION ALL SELECT *, 'rate', 'accepted_range' FROM fx_quotes WHERE rate < 0.000001
    UNION ALL SELECT *, 'rate_date', 'accepted_range' FROM fx_quotes
              WHERE rate_date NOT BETWEEN DATE '2020-01-01' AND fetched_at::DATE
)
SELECT quote_id, column_name, rule, count(*) AS occurrences, base_currency, target_currency, rate,
       rate_date
FROM broken GROUP BY ALL
