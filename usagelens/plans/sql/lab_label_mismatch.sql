-- Where the file's lab differs from the Entity inside the extract.
SELECT _source_lab, Entity, count(*) AS row_count
FROM bronze
WHERE Entity IS NULL OR Entity IS DISTINCT FROM _source_lab
GROUP BY ALL
ORDER BY _source_lab NULLS LAST, Entity NULLS LAST
