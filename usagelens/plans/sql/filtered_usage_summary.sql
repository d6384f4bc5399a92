-- Headline figures under each saved filter.
, f AS (
    SELECT filter_id,
        list_distinct(coalesce(labs, [])) AS labs, len(coalesce(labs, [])) AS nl,
        list_distinct(coalesce(reports, [])) AS reports, len(coalesce(reports, [])) AS nr,
        list_distinct(coalesce(users, [])) AS users, len(coalesce(users, [])) AS nu
    FROM saved_filters
),
matched AS (
    SELECT f.filter_id, g.*
    FROM f JOIN gold g
      ON (f.nl = 0 OR (g.Entity IS NOT NULL AND coalesce(list_contains(f.labs, g.Entity), false)))
     AND (f.nr = 0 OR (g.ReportName IS NOT NULL AND coalesce(list_contains(f.reports, g.ReportName), false)))
     AND (f.nu = 0 OR (g.UserName_Clean IS NOT NULL AND coalesce(list_contains(f.users, g.UserName_Clean), false)))
)
SELECT f.filter_id,
    CAST(sum(m.Total_Executions) AS BIGINT) AS Total_Executions,
    count(DISTINCT m.ReportName) AS Total_Unique_Reports,
    count(DISTINCT CASE WHEN NOT m.IsSystemAccount THEN m.UserName_Clean END) AS Total_Active_Users,
    count(DISTINCT m.Entity) AS Total_Labs
FROM f LEFT JOIN matched m ON f.filter_id = m.filter_id
GROUP BY f.filter_id
ORDER BY f.filter_id
