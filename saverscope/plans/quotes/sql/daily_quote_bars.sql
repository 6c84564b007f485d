WITH bars AS (
    SELECT base_currency, target_currency, rate_date,
           first(rate ORDER BY fetched_at, quote_id) AS open_rate,
           max(rate) AS high_rate, min(rate) AS low_rate,
           last(rate ORDER BY fetched_at, quote_id) AS close_rate,
           avg(rate)::DOUBLE AS mean_rate, count(*) AS quote_count
    FROM (SELECT DISTINCT * FROM fx_quotes WHERE rate > 0 AND rate_date IS NOT NULL)
    GROUP BY ALL
)
SELECT *, (close_rate - lag(close_rate) OVER pair)::DOUBLE / lag(close_rate) OVER pair * 100
              AS change_pct
FROM bars
WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY rate_date)
