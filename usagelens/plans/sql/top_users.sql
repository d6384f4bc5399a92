-- The ten people with most executions per (account, domain, lab).
SELECT
    UserName_Clean, Domain, Entity,
    CAST(sum(Total_Executions) AS BIGINT) AS Total_Executions,
    count(DISTINCT ReportName) AS Reports_Run
FROM gold
WHERE NOT IsSystemAccount
GROUP BY UserName_Clean, Domain, Entity
ORDER BY Total_Executions DESC NULLS LAST, UserName_Clean NULLS LAST, Domain NULLS LAST, Entity NULLS LAST
LIMIT 10
