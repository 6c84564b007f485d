-- uses: response_entries, typed_entries
WITH checked AS (
    SELECT response_id,
           count(DISTINCT (series, period)) FILTER (
               length(series) <= 10 AND length(base) <= 3 AND period NOTNULL AND value NOTNULL
           ) = count(*) AS is_sound
    FROM typed_entries GROUP BY response_id
)
SELECT response_id, feed,
       CASE WHEN feed NOT IN ('fx_daily', 'fx_range', 'gold_daily', 'gold_csv', 'index_daily',
                              'index_range', 'inflation', 'deposit') THEN 'unknown_feed'
            WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN len(entries) = 0 THEN 'empty'
            WHEN is_sound THEN 'accepted'
            ELSE 'rejected' END AS outcome,
       if(outcome = 'accepted', len(entries), 0) AS row_count, deliveries
FROM response_entries
LEFT JOIN checked USING (response_id)
JOIN (SELECT response_id, count(*) AS deliveries FROM feed_responses GROUP BY ALL)
USING (response_id)
