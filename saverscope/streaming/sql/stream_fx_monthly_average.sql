WITH day_rates AS (
    SELECT DISTINCT ON (base_currency, target_currency, rate_date) *
    FROM fx_quotes WHERE rate IS NOT NULL AND rate_date IS NOT NULL
    ORDER BY fetched_at DESC, quote_id DESC
)
SELECT base_currency, target_currency, date_trunc('month', rate_date)::DATE AS month,
       count(*) AS day_count,
       (((sum(rate) * 2000000)::HUGEINT + 10000 * count(*)) // (20000 * count(*))) / 100
           AS avg_monthly_rate
FROM day_rates WHERE rate > 0 GROUP BY ALL
