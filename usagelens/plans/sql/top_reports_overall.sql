-- The ten most executed report names across labs.
SELECT
    ReportName,
    CAST(sum(Total_Executions) AS BIGINT) AS Total_Executions,
    count(DISTINCT UserName_Clean) AS Unique_Users,
    count(DISTINCT Entity) AS Labs
FROM gold
GROUP BY ReportName
ORDER BY Total_Executions DESC NULLS LAST, ReportName NULLS LAST
LIMIT 10
