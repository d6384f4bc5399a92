-- Executions of people versus service accounts in each lab.
SELECT Entity, IsSystemAccount, CAST(sum(Total_Executions) AS BIGINT) AS Total_Executions
FROM gold
GROUP BY Entity, IsSystemAccount
ORDER BY Entity NULLS LAST, IsSystemAccount NULLS LAST
