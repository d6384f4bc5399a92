-- Executions, distinct reports and distinct people per lab.
SELECT
    Entity,
    CAST(sum(Total_Executions) AS BIGINT) AS Total_Executions,
    count(DISTINCT ReportName) AS Unique_Reports,
    count(DISTINCT CASE WHEN NOT IsSystemAccount THEN UserName_Clean END) AS Active_Users
FROM gold
GROUP BY Entity
ORDER BY Total_Executions DESC NULLS LAST, Entity NULLS LAST
