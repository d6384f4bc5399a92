-- Reports whose repeated totals disagree with their users' runs within one file.
SELECT * FROM (
    SELECT file_id, sheet, ItemPath, ReportName,
           count(*) AS user_rows,
           CAST(sum(UserExecCount) AS BIGINT) AS user_exec_sum,
           min(NbExecutions) AS nb_min,
           max(NbExecutions) AS nb_max
    FROM bronze_lineage
    GROUP BY file_id, sheet, ItemPath, ReportName
)
WHERE coalesce(nb_min <> nb_max OR user_exec_sum <> nb_max OR user_exec_sum IS NULL OR nb_max IS NULL, true)
ORDER BY file_id, sheet NULLS LAST, ItemPath NULLS LAST, ReportName NULLS LAST
