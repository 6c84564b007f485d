-- uses: clean_fx, clean_gold
SELECT country, price_date, close_usd AS gold_close_usd, rate AS usd_rate,
       ((g.units * f.units + 500000) // 1000000) / 100 AS gold_price_per_oz,
       ((2 * g.units * f.units + 31103500) // (2 * 31103500)) / 100 AS gold_price_per_gram
FROM (SELECT country, currency, unnest((SELECT list(g) FROM clean_gold g), recursive := true)
      FROM markets) g
ASOF JOIN (SELECT * FROM clean_fx WHERE base_currency = 'USD') f
  ON f.target_currency = g.currency AND g.price_date >= f.rate_date
