-- uses: winning_observations
WITH delivered AS (
    SELECT series AS country, period::INT AS year, 'deposit' AS rate_type,
           value::DECIMAL(18, 14) AS value, fetched_at
    FROM winning_observations WHERE feed = 'deposit'
)
SELECT country, year, rate_type, coalesce(d.value, s.rate_pct) AS rate_pct,
       if(s.id IS NULL, 'worldbank', s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at
FROM interest_rates s FULL JOIN delivered d USING (country, year, rate_type)
