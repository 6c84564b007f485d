-- uses: winning_observations
WITH delivered AS (
    SELECT period::DATE AS price_date,
           value::DECIMAL(10, 2) AS value, fetched_at
    FROM winning_observations WHERE feed = 'gold_csv'
)
SELECT price_date, coalesce(d.value, s.close_usd) AS close_usd,
       if(d.value IS NOT NULL, 'stooq', s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at
FROM gold_prices s FULL JOIN delivered d USING (price_date)
