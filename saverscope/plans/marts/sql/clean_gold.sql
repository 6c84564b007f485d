-- Positive gold closes, also as whole cents.
SELECT *, (close_usd::DECIMAL(38, 2) * 100)::HUGEINT AS units FROM gold_prices WHERE close_usd > 0
