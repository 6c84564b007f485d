-- uses: winning_observations
WITH delivered AS (
    SELECT base AS base_currency, series AS target_currency, period::DATE AS rate_date,
           value::DECIMAL(18, 6) AS value, fetched_at
    FROM winning_observations WHERE feed = 'fx_range'
)
SELECT base_currency, target_currency, rate_date, coalesce(d.value, s.rate) AS rate,
       if(s.id IS NULL, 'frankfurter', s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at
FROM exchange_rates s FULL JOIN delivered d USING (base_currency, target_currency, rate_date)
