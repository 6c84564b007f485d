-- uses: decode_observations
-- The stored table after loading all its feeds. New rows get arbitrary unique ids.
WITH delivered AS (
    SELECT DISTINCT ON (series, base, period)
           series AS country, period::DATE AS index_date,
           value::DECIMAL(14, 2) AS value, feed, fetched_at
    FROM decode_observations WHERE feed IN ('index_daily', 'index_range')
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT coalesce(s.id, -row_number() OVER ()) AS id, country, index_date,
       coalesce(d.value, s.asi_value) AS asi_value,
       if(s.id IS NULL, 'ngxpulse', s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at
FROM index_levels s FULL JOIN delivered d USING (country, index_date)
