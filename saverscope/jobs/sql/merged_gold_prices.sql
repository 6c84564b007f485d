-- uses: decode_observations
-- The stored table after loading all its feeds. New rows get arbitrary unique ids.
WITH delivered AS (
    SELECT DISTINCT ON (series, base, period)
           period::DATE AS price_date,
           value::DECIMAL(10, 2) AS value, feed, fetched_at
    FROM decode_observations WHERE feed IN ('gold_daily', 'gold_csv')
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT coalesce(s.id, -row_number() OVER ()) AS id, price_date,
       coalesce(d.value, s.close_usd) AS close_usd,
       CASE feed WHEN 'gold_daily' THEN 'goldapi' WHEN 'gold_csv' THEN 'stooq'
                 ELSE s.source END AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at
FROM gold_prices s FULL JOIN delivered d USING (price_date)
