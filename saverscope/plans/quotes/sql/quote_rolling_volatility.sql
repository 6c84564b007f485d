-- uses: live_quotes
WITH moves AS (
    SELECT quote_id, base_currency, target_currency, fetched_at,
           ln(rate::DOUBLE / lag(rate) OVER pair) AS log_return
    FROM live_quotes
    WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY fetched_at, quote_id)
)
SELECT *, stddev_samp(log_return) OVER recent AS rolling_stddev
FROM moves
WHERE log_return IS NOT NULL
WINDOW recent AS (PARTITION BY base_currency, target_currency ORDER BY fetched_at, quote_id
                  ROWS 29 PRECEDING)
