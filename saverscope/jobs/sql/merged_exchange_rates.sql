-- uses: decode_observations
-- The stored table after loading all its feeds. New rows get arbitrary unique ids.
WITH delivered AS (
    SELECT DISTINCT ON (series, base, period)
           base AS base_currency, series AS target_currency, period::DATE AS rate_date,
           value::DECIMAL(18, 6) AS value, feed, fetched_at
    FROM decode_observations WHERE feed IN ('fx_daily', 'fx_range')
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT coalesce(s.id, -row_number() OVER ()) AS id, base_currency, target_currency, rate_date,
       coalesce(d.value, s.rate) AS rate,
       if(s.id IS NULL, 'frankfurter', s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at
FROM exchange_rates s FULL JOIN delivered d USING (base_currency, target_currency, rate_date)
