-- Total run time of each report per lab and its components.
SELECT ReportName, Entity,
    sum(UserExecCount)::BIGINT AS Total_Executions,
    sum(UserExecCount * Avg_TotalDuration_Sec) AS Total_Duration_Sec,
    sum(UserExecCount * Avg_DataRetrieval_Sec) AS DataRetrieval_Sec,
    sum(UserExecCount * Avg_Processing_Sec) AS Processing_Sec,
    sum(UserExecCount * Avg_Rendering_Sec) AS Rendering_Sec
FROM silver
GROUP BY ReportName, Entity
ORDER BY Total_Duration_Sec DESC NULLS LAST, ReportName NULLS LAST, Entity NULLS LAST
