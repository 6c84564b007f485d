-- Positive rates, also as whole millionths so that ratios can be rounded exactly.
SELECT *, (rate::DECIMAL(38, 6) * 1000000)::HUGEINT AS units FROM exchange_rates WHERE rate > 0
