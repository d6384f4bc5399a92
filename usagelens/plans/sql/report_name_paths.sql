-- Report names under more than one path within a lab.
SELECT Entity, ReportName, count(*) AS path_count, list_sort(list(ItemPath)) AS paths
FROM (SELECT DISTINCT Entity, ReportName, ItemPath FROM silver WHERE ReportName IS NOT NULL AND ItemPath IS NOT NULL)
GROUP BY Entity, ReportName
HAVING count(*) >= 2
ORDER BY Entity NULLS LAST, ReportName
