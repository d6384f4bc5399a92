-- The ten people with most executions across labs and domains.
SELECT
    UserName_Clean,
    CAST(sum(Total_Executions) AS BIGINT) AS Total_Executions,
    count(DISTINCT ReportName) AS Reports_Run,
    count(DISTINCT Entity) AS Labs
FROM gold
WHERE NOT IsSystemAccount AND UserName_Clean IS NOT NULL
GROUP BY UserName_Clean
ORDER BY Total_Executions DESC NULLS LAST, UserName_Clean
LIMIT 10
