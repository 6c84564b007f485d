-- uses: clean_fx
WITH calendar AS (
    SELECT base_currency, target_currency,
           unnest(generate_series(first_date, (SELECT max(rate_date) FROM clean_fx),
                                  INTERVAL 1 DAY))::DATE AS cal_date
    FROM (SELECT base_currency, target_currency, min(rate_date) AS first_date
          FROM clean_fx GROUP BY ALL)
)
SELECT c.base_currency, c.target_currency, cal_date, rate, rate_date AS observed_date,
       (cal_date - rate_date)::INT AS age_days
FROM calendar c
ASOF JOIN clean_fx f
  ON f.base_currency = c.base_currency AND f.target_currency = c.target_currency
 AND c.cal_date >= f.rate_date
