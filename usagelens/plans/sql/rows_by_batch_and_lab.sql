-- Raw row counts per batch folder and file-name lab.
SELECT _source_month, _source_lab, count(*) AS row_count
FROM bronze
GROUP BY ALL
ORDER BY _source_month NULLS LAST, _source_lab NULLS LAST
