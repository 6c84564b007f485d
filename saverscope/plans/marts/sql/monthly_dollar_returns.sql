-- uses: clean_fx
WITH closes AS (
    SELECT target_currency AS currency, date_trunc('month', rate_date)::DATE AS month,
           arg_max(units, rate_date) AS units
    FROM clean_fx WHERE base_currency = 'USD' GROUP BY ALL
)
SELECT now.currency, now.month, now.units / prior.units - 1 AS monthly_return,
       100 * now.units > 105 * prior.units AS devalued
FROM closes now
JOIN closes prior ON prior.currency = now.currency AND prior.month + INTERVAL 1 MONTH = now.month
