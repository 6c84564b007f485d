-- uses: winning_observations
WITH delivered AS (
    SELECT series AS country, period::DATE AS index_date,
           value::DECIMAL(14, 2) AS value, fetched_at
    FROM winning_observations WHERE feed = 'index_range'
)
SELECT country, index_date, coalesce(d.value, s.asi_value) AS asi_value,
       if(s.id IS NULL, 'ngxpulse', s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at
FROM index_levels s FULL JOIN delivered d USING (country, index_date)
