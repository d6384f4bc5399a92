-- Distinct cleaned domains.
SELECT DISTINCT Domain FROM silver ORDER BY Domain NULLS LAST
