-- uses: annual_summary
WITH priced AS (
    SELECT *, (year_end_usd_rate::DECIMAL(38, 6) * 1000000)::HUGEINT AS usd,
           (year_end_gold_usd::DECIMAL(38, 2) * 100)::HUGEINT * usd AS gold,
           (year_end_asi::DECIMAL(38, 2) * 100)::HUGEINT AS asi
    FROM annual_summary
), assets AS (
    SELECT y.country, y.year, y.inflation_rate_pct,
           unnest(['cash', 'deposit', 'usd', 'gold', 'index']) AS asset,
           unnest([0, round(y.deposit_rate_pct, 2)::DOUBLE] || list_transform(
               [[y.usd, p.usd], [y.gold, p.gold], [y.asi, p.asi]],
               lambda v: (sign(v[1] - v[2]) * ((20000 * abs(v[1] - v[2]) + v[2]) // (2 * v[2])))
                         / 100
           )) AS return_pct
    FROM priced y JOIN priced p ON p.country = y.country AND p.year = y.year - 1
)
SELECT country, year, asset, return_pct,
       rank() OVER (PARTITION BY country, year ORDER BY return_pct DESC)::INT AS asset_rank,
       return_pct::DECIMAL(24, 2) > inflation_rate_pct AS beats_inflation
FROM assets WHERE return_pct IS NOT NULL
