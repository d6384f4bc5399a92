-- Every delivered file classified by its content.
, formats AS (
    SELECT file_id, file_name,
        CASE
            WHEN header IS NULL THEN 'unreadable'
            WHEN coalesce(starts_with(upper(hex(magic)), '504B0304'), false) THEN 'workbook'
            WHEN starts_with(regexp_replace(header, '^\x{FEFF}', ''), '"') AND contains(header, chr(9)) THEN 'wrapped_tsv'
            ELSE 'csv'
        END AS format
    FROM extract_files
)
SELECT file_id, file_name, format,
    CASE format
        WHEN 'unreadable' THEN false
        WHEN 'workbook' THEN NOT coalesce(ends_with(file_name, '.xlsx'), false)
        ELSE NOT coalesce(ends_with(file_name, '.csv'), false)
    END AS name_mismatch
FROM formats
ORDER BY file_id
