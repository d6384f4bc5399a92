-- People ranked by executions within each lab, ranks up to ten.
, grouped AS (
    SELECT
        UserName_Clean, Domain, Entity,
        CAST(sum(Total_Executions) AS BIGINT) AS Total_Executions,
        count(DISTINCT ReportName) AS Reports_Run
    FROM gold
    WHERE NOT IsSystemAccount
    GROUP BY UserName_Clean, Domain, Entity
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY Entity ORDER BY Total_Executions DESC NULLS LAST) AS BIGINT) AS lab_rank
    FROM grouped
)
SELECT Entity, UserName_Clean, Domain, Total_Executions, Reports_Run, lab_rank
FROM ranked
WHERE lab_rank <= 10
ORDER BY Entity NULLS LAST, lab_rank, UserName_Clean NULLS LAST, Domain NULLS LAST
