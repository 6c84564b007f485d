-- uses: stored_observations, labelled_winners
WITH corrected AS (
    SELECT table_name, series, base, period, true AS is_stored, coalesce(h.value, s.value) AS value,
           if(s.id IS NULL OR h.feed = 'gold_csv', h.source, s.source) AS source,
           coalesce(h.fetched_at, s.loaded_at) AS loaded_at
    FROM stored_observations s
    FULL JOIN (SELECT * FROM labelled_winners WHERE is_history) h
    USING (table_name, series, base, period)
)
SELECT table_name, series, base, period,
       CASE WHEN is_stored IS NULL THEN 'inserted'
            WHEN c.loaded_at IS NULL OR d.fetched_at > c.loaded_at THEN 'updated'
            ELSE 'kept' END AS action,
       c.value AS old_value, d.value AS delivered_value,
       if(action = 'kept', c.value, d.value) AS value,
       if(action = 'inserted' OR (action = 'updated' AND d.feed = 'gold_daily'),
          d.source, c.source) AS source,
       if(action = 'kept', c.loaded_at, d.fetched_at) AS loaded_at
FROM labelled_winners d LEFT JOIN corrected c USING (table_name, series, base, period)
WHERE NOT is_history
