-- uses: stored_observations, labelled_winners, backfill_gap_plan
WITH delivered AS (
    SELECT * FROM labelled_winners w
    WHERE is_history AND EXISTS (
        SELECT 1 FROM backfill_gap_plan g
        WHERE g.table_name = w.table_name AND g.series = w.series AND g.base = w.base
          AND try_cast(w.period AS DATE) BETWEEN gap_start AND gap_end)
)
SELECT table_name, series, base, period::DATE AS obs_date,
       coalesce(d.value, s.value)::DECIMAL(18, 6) AS value,
       if(s.id IS NULL OR d.feed = 'gold_csv', d.source, s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN d.feed IS NULL THEN 'untouched'
            ELSE 'updated' END AS action
FROM stored_observations s FULL JOIN delivered d USING (table_name, series, base, period)
WHERE table_name NOT IN ('inflation', 'interest_rates')
