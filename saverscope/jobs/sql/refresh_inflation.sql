-- uses: winning_observations
WITH delivered AS (
    SELECT series AS country, period::INT AS year,
           value::DECIMAL(18, 14) AS value, fetched_at
    FROM winning_observations WHERE feed = 'inflation'
)
SELECT country, year, coalesce(d.value, s.inflation) AS inflation,
       if(s.id IS NULL, 'worldbank', s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at
FROM inflation s FULL JOIN delivered d USING (country, year)
