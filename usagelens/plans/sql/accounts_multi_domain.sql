-- People seen under more than one domain in the same lab.
SELECT Entity, UserName_Clean, count(*) AS domain_count, list_sort(list(Domain)) AS domains
FROM (SELECT DISTINCT Entity, UserName_Clean, Domain FROM silver WHERE NOT IsSystemAccount AND UserName_Clean IS NOT NULL AND Domain IS NOT NULL)
GROUP BY Entity, UserName_Clean
HAVING count(*) >= 2
ORDER BY Entity NULLS LAST, UserName_Clean
