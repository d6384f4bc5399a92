-- The lab each file, or each workbook sheet, stands for.
, sources AS (
    SELECT file_id, CAST(NULL AS VARCHAR) AS sheet, file_name AS source_text
    FROM extract_files WHERE NOT coalesce(starts_with(upper(hex(magic)), '504B0304'), false)
    UNION ALL
    SELECT DISTINCT u.file_id, u.sheet, u.sheet
    FROM usage_extract u JOIN extract_files f ON u.file_id = f.file_id
    WHERE coalesce(starts_with(upper(hex(f.magic)), '504B0304'), false)
)
SELECT file_id, sheet,
    upper(trim(regexp_extract(trim(replace(replace(source_text, '.csv', ''), '.xlsx', ''), ' '), '([^-]*)$', 1), ' ')) AS lab
FROM sources
ORDER BY file_id, sheet NULLS LAST
