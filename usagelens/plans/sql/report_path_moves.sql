-- Named reports whose set of paths changed from one valid month to the next within a lab.
, month_paths AS (
    SELECT Entity, ReportName, Month, list_sort(list(ItemPath)) AS Paths
    FROM (
        SELECT DISTINCT Entity, ReportName, Month, ItemPath FROM gold
        WHERE regexp_full_match(Month, '\d{4}-(0[1-9]|1[0-2])') AND ReportName IS NOT NULL AND ItemPath IS NOT NULL
    )
    GROUP BY Entity, ReportName, Month
),
lagged AS (
    SELECT *,
        lag(Month) OVER (PARTITION BY Entity, ReportName ORDER BY Month) AS Previous_Month,
        lag(Paths) OVER (PARTITION BY Entity, ReportName ORDER BY Month) AS Previous_Paths
    FROM month_paths
)
SELECT Entity, ReportName, Previous_Month, Month, Previous_Paths, Paths
FROM lagged
WHERE Previous_Month IS NOT NULL AND Paths <> Previous_Paths
ORDER BY Entity NULLS LAST, ReportName, Month
