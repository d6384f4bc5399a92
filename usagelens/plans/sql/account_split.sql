-- Executions of people versus service accounts overall.
SELECT IsSystemAccount, CAST(sum(Total_Executions) AS BIGINT) AS Total_Executions
FROM gold
GROUP BY IsSystemAccount
ORDER BY IsSystemAccount NULLS LAST
