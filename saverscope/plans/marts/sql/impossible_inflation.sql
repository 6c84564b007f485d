SELECT country, year, i.inflation AS inflation_rate_pct
FROM inflation i
WHERE year >= 2020 AND i.inflation <= -100
