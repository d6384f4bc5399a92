-- Raw row counts per batch folder.
SELECT _source_month, count(*) AS row_count FROM bronze GROUP BY ALL ORDER BY _source_month NULLS LAST
