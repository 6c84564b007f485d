-- uses: live_quotes
SELECT quote_id, base_currency, target_currency, fetched_at, rate,
       max(rate) OVER pair AS running_peak,
       (rate - running_peak)::DOUBLE / running_peak * 100 AS drawdown_pct,
       1000000 * rate::DOUBLE / first(rate) OVER pair AS rebased_value
FROM live_quotes
WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY fetched_at, quote_id)
