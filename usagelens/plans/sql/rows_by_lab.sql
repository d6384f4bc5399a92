-- Clean-layer rows per lab.
SELECT Entity, count(*) AS row_count FROM silver GROUP BY ALL ORDER BY Entity NULLS LAST
