SELECT i.country, i.year, i.inflation AS inflation_rate_pct,
       CASE WHEN min(earlier.inflation) <= -100 THEN NULL
            ELSE coalesce(product(1 + earlier.inflation::DOUBLE / 100), 1)
       END AS cumulative_inflation_factor,
       round(1000000 / cumulative_inflation_factor, 2) AS real_value_of_1m
FROM inflation i
LEFT JOIN inflation earlier
  ON earlier.country = i.country AND earlier.year >= 2020 AND earlier.year < i.year
WHERE i.year >= 2020 AND i.inflation IS NOT NULL
GROUP BY i.country, i.year, i.inflation
