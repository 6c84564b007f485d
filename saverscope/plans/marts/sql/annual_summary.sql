-- uses: clean_fx, clean_gold, clean_index
WITH index_ends AS (
    SELECT DISTINCT ON (country, year) *, year(index_date)::INT AS year
    FROM clean_index ORDER BY index_date DESC
), dollar_ends AS (
    SELECT DISTINCT ON (currency, year) *, target_currency AS currency, year(rate_date)::INT AS year
    FROM clean_fx WHERE base_currency = 'USD' ORDER BY rate_date DESC
), gold_ends AS (
    SELECT DISTINCT ON (year) *, year(price_date)::INT AS year
    FROM clean_gold ORDER BY price_date DESC
), joined AS (
    SELECT country, year, p.inflation, d.rate_pct, f.rate, g.close_usd, i.asi_value,
           f.units AS usd, lag(f.units) OVER market AS usd0,
           g.units AS gold, lag(g.units) OVER market AS gold0,
           i.units AS asi, lag(i.units) OVER market AS asi0
    FROM markets
    JOIN index_ends i USING (country)
    LEFT JOIN dollar_ends f USING (currency, year)
    LEFT JOIN gold_ends g USING (year)
    LEFT JOIN inflation p USING (country, year)
    LEFT JOIN (SELECT * FROM interest_rates WHERE rate_type = 'deposit') d USING (country, year)
    WINDOW market AS (PARTITION BY country ORDER BY year)
)
SELECT country, year, inflation AS inflation_rate_pct, rate_pct AS deposit_rate_pct,
       rate AS year_end_usd_rate,
       (sign(usd - usd0) * ((20000 * abs(usd - usd0) + usd0) // (2 * usd0))) / 100
           AS depreciation_yoy_pct,
       close_usd AS year_end_gold_usd,
       (sign(gold - gold0) * ((20000 * abs(gold - gold0) + gold0) // (2 * gold0))) / 100
           AS gold_return_yoy_pct,
       asi_value AS year_end_asi,
       (sign(asi - asi0) * ((20000 * abs(asi - asi0) + asi0) // (2 * asi0))) / 100
           AS asi_return_yoy_pct
FROM joined
