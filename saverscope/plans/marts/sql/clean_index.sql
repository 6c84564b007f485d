-- Positive index levels, also as whole hundredths.
SELECT *, (asi_value::DECIMAL(38, 2) * 100)::HUGEINT AS units FROM index_levels WHERE asi_value > 0
