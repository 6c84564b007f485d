-- uses: decode_observations
-- The newest accepted value of each feed for each natural key.
SELECT DISTINCT ON (feed, series, base, period) *
FROM decode_observations
ORDER BY fetched_at DESC, response_id DESC
