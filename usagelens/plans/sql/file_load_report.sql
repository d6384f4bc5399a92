-- Per-file load report.
, stats AS (
    SELECT file_id, count(*) AS n,
        sum(
            (UserExecCount IS NOT NULL AND NOT coalesce(regexp_full_match(trim(UserExecCount, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(UserExecCount, ' ') AS BIGINT) IS NOT NULL, false))::INT
          + (NbExecutions IS NOT NULL AND NOT coalesce(regexp_full_match(trim(NbExecutions, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(NbExecutions, ' ') AS BIGINT) IS NOT NULL, false))::INT
          + (Avg_RowCount IS NOT NULL AND NOT coalesce(regexp_full_match(trim(Avg_RowCount, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(Avg_RowCount, ' ') AS BIGINT) IS NOT NULL, false))::INT
          + (Avg_ByteCount IS NOT NULL AND NOT coalesce(regexp_full_match(trim(Avg_ByteCount, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(Avg_ByteCount, ' ') AS BIGINT) IS NOT NULL, false))::INT
          + (Avg_TotalDuration_Sec IS NOT NULL AND NOT coalesce(regexp_full_match(trim(Avg_TotalDuration_Sec, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))::INT
          + (Max_TotalDuration_Sec IS NOT NULL AND NOT coalesce(regexp_full_match(trim(Max_TotalDuration_Sec, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))::INT
          + (P95_TotalDuration_Sec IS NOT NULL AND NOT coalesce(regexp_full_match(trim(P95_TotalDuration_Sec, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))::INT
          + (Avg_DataRetrieval_Sec IS NOT NULL AND NOT coalesce(regexp_full_match(trim(Avg_DataRetrieval_Sec, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))::INT
          + (Avg_Processing_Sec IS NOT NULL AND NOT coalesce(regexp_full_match(trim(Avg_Processing_Sec, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))::INT
          + (Avg_Rendering_Sec IS NOT NULL AND NOT coalesce(regexp_full_match(trim(Avg_Rendering_Sec, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))::INT
        ) AS failures
    FROM usage_extract
    GROUP BY file_id
)
SELECT m.batch, m.file_id, m.file_name, m.status,
    CASE WHEN m.status = 'loaded' THEN coalesce(s.n, 0) END::BIGINT AS rows,
    CASE WHEN m.status = 'loaded' THEN len(string_split(regexp_replace(m.header, '^\x{FEFF}', ''),
        CASE WHEN starts_with(regexp_replace(m.header, '^\x{FEFF}', ''), '"') AND contains(m.header, chr(9)) THEN chr(9) ELSE ',' END)) END::INTEGER AS n_columns,
    CASE WHEN m.status = 'loaded' THEN coalesce(s.failures, 0) END::BIGINT AS cast_failures
FROM manifest m LEFT JOIN stats s ON m.file_id = s.file_id
UNION ALL
SELECT e.batch, NULL, NULL, 'missing_folder', NULL, NULL, NULL
FROM enabled_batches e
WHERE e.batch NOT IN (SELECT DISTINCT batch FROM extract_files WHERE batch IS NOT NULL)
ORDER BY 1 NULLS LAST, 2 NULLS LAST
