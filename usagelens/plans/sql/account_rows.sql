-- Clean-layer rows of people versus service accounts.
SELECT IsSystemAccount, count(*) AS row_count FROM silver GROUP BY ALL ORDER BY IsSystemAccount NULLS LAST
