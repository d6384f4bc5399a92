-- Headline figures over the summary layer.
SELECT
    CAST(sum(Total_Executions) AS BIGINT) AS Total_Executions,
    count(DISTINCT ReportName) AS Total_Unique_Reports,
    count(DISTINCT CASE WHEN NOT IsSystemAccount THEN UserName_Clean END) AS Total_Active_Users,
    count(DISTINCT Entity) AS Total_Labs
FROM gold
