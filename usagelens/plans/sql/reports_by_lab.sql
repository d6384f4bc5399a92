-- Executions and distinct users of each named report in each lab.
SELECT
    Entity, ReportName,
    CAST(sum(Total_Executions) AS BIGINT) AS Total_Executions,
    count(DISTINCT UserName_Clean) AS Unique_Users
FROM gold
WHERE ReportName IS NOT NULL
GROUP BY Entity, ReportName
ORDER BY Entity NULLS LAST, Total_Executions DESC NULLS LAST, ReportName
