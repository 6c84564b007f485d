-- uses: peer_currency_correlation
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([country_a, country_b]) AS country, unnest([country_b, country_a]) AS peer
    FROM peer_currency_correlation WHERE correlation >= 0.8
), reach AS (
    SELECT country, country AS reached FROM markets
    UNION
    SELECT reach.country, peer FROM reach JOIN links ON links.country = reached
)
SELECT country, min(reached) AS bloc, count(*) AS bloc_size,
       (SELECT count(*) FROM links WHERE links.country = reach.country) AS link_count
FROM reach GROUP BY country
