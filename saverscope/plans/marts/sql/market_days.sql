-- uses: clean_fx, clean_gold, clean_index
-- Each market's three latest prices on every day through the month of its last date.
WITH bounds AS (
    SELECT country, currency,
           greatest((SELECT max(price_date) FROM clean_gold),
                    (SELECT max(index_date) FROM clean_index i WHERE i.country = m.country),
                    (SELECT max(rate_date) FROM clean_fx WHERE target_currency = m.currency))
               AS last_date
    FROM markets m
), calendar AS (
    SELECT *, unnest(generate_series((SELECT min(price_date) FROM clean_gold), last_day(last_date),
                                     INTERVAL 1 DAY))::DATE AS day
    FROM bounds
)
SELECT c.country, day, last_date, f.rate AS usd_rate, g.close_usd AS gold_close_usd, i.asi_value,
       f.units AS usd, g.units AS gold, i.units AS asi
FROM calendar c
ASOF JOIN (SELECT * FROM clean_fx WHERE base_currency = 'USD') f
  ON f.target_currency = c.currency AND c.day >= f.rate_date
ASOF JOIN clean_gold g ON c.day >= g.price_date
ASOF JOIN clean_index i ON i.country = c.country AND c.day >= i.index_date
