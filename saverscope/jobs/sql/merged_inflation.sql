-- uses: decode_observations
-- The stored table after loading all its feeds. New rows get arbitrary unique ids.
WITH delivered AS (
    SELECT DISTINCT ON (series, base, period)
           series AS country, period::INT AS year,
           value::DECIMAL(18, 14) AS value, feed, fetched_at
    FROM decode_observations WHERE feed = 'inflation'
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT coalesce(s.id, -row_number() OVER ()) AS id, country, year,
       coalesce(d.value, s.inflation) AS inflation,
       if(s.id IS NULL, 'worldbank', s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at
FROM inflation s FULL JOIN delivered d USING (country, year)
