-- uses: clean_fx
SELECT base_currency, target_currency, rate_date, rate,
       ln(units / lag(units) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date))
           AS log_return
FROM clean_fx
QUALIFY log_return IS NOT NULL
