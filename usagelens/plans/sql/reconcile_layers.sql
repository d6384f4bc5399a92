-- Rows and executions per lab across the layers.
, labs AS (
    SELECT Entity FROM bronze UNION SELECT Entity FROM silver UNION SELECT Entity FROM gold
),
b AS (SELECT Entity, count(*) AS n FROM bronze GROUP BY Entity),
s AS (SELECT Entity, count(*) AS n, sum(UserExecCount) AS e FROM silver GROUP BY Entity),
g AS (SELECT Entity, sum(Total_Executions) AS e FROM gold GROUP BY Entity)
SELECT
    l.Entity,
    coalesce(b.n, 0) AS bronze_rows,
    coalesce(s.n, 0) AS silver_rows,
    CAST(s.e AS BIGINT) AS silver_executions,
    CAST(g.e AS BIGINT) AS gold_executions,
    coalesce(b.n, 0) = coalesce(s.n, 0) AND s.e IS NOT DISTINCT FROM g.e AS consistent
FROM labs l
LEFT JOIN b ON l.Entity IS NOT DISTINCT FROM b.Entity
LEFT JOIN s ON l.Entity IS NOT DISTINCT FROM s.Entity
LEFT JOIN g ON l.Entity IS NOT DISTINCT FROM g.Entity
ORDER BY l.Entity NULLS LAST
