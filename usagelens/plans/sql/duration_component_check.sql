-- Per lab, rows whose time components do not add up to the average duration.
SELECT
    Entity,
    count(*) FILTER (WHERE Avg_TotalDuration_Sec IS NOT NULL AND Avg_DataRetrieval_Sec IS NOT NULL AND Avg_Processing_Sec IS NOT NULL AND Avg_Rendering_Sec IS NOT NULL) AS rows_checked,
    count(*) FILTER (WHERE Avg_TotalDuration_Sec IS NOT NULL AND Avg_DataRetrieval_Sec IS NOT NULL AND Avg_Processing_Sec IS NOT NULL AND Avg_Rendering_Sec IS NOT NULL
        AND abs(CAST(Avg_DataRetrieval_Sec AS DECIMAL(38,6)) + CAST(Avg_Processing_Sec AS DECIMAL(38,6)) + CAST(Avg_Rendering_Sec AS DECIMAL(38,6)) - CAST(Avg_TotalDuration_Sec AS DECIMAL(38,6))) > 0.0015) AS rows_off
FROM silver
GROUP BY Entity
ORDER BY Entity NULLS LAST
