-- uses: index_drawdown
WITH runs AS (
    SELECT *, asi_value < running_peak_to_date AS under_water,
           count(*) FILTER (NOT under_water) OVER (PARTITION BY country ORDER BY index_date) AS run
    FROM index_drawdown
), troughs AS (
    SELECT DISTINCT ON (country, run) *, count(*) OVER (PARTITION BY country, run) AS observations
    FROM runs WHERE under_water ORDER BY asi_value, index_date
), peaks AS (
    SELECT * FROM runs WHERE NOT under_water
)
SELECT t.country, peak.index_date AS peak_date, peak.asi_value AS peak_value,
       t.index_date AS trough_date, t.asi_value AS trough_value, later.index_date AS recovery_date,
       t.drawdown_from_peak_pct AS depth_pct, observations,
       (later.index_date - peak.index_date)::INT AS days_to_recover
FROM troughs t
JOIN peaks peak ON peak.country = t.country AND peak.run = t.run
LEFT JOIN peaks later ON later.country = t.country AND later.run = t.run + 1
