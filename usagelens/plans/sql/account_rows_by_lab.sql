-- Clean-layer rows per lab and account type.
SELECT Entity, IsSystemAccount, count(*) AS row_count FROM silver GROUP BY ALL
ORDER BY Entity NULLS LAST, IsSystemAccount NULLS LAST
