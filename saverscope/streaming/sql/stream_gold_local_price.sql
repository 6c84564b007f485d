-- uses: live_quotes, clean_gold
WITH priced AS (
    SELECT quote_id, target_currency, fetched_at, rate AS usd_rate, price_date AS gold_date,
           close_usd AS gold_close_usd, (rate::DECIMAL(38, 6) * 1000000)::HUGEINT * units AS ounce
    FROM live_quotes ASOF JOIN clean_gold ON rate_date >= price_date
    WHERE base_currency = 'USD'
)
SELECT * EXCLUDE (ounce), ((ounce + 500000) // 1000000) / 100 AS gold_price_per_oz,
       ((2 * ounce + 31103500) // (2 * 31103500)) / 100 AS gold_price_per_gram
FROM priced
