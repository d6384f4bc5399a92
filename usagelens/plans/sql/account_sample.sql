-- Raw, domain and clean account names of the first twenty rows in name order.
SELECT UserName_Raw, Domain, UserName_Clean
FROM silver
ORDER BY UserName_Raw NULLS LAST, Domain NULLS LAST, UserName_Clean NULLS LAST
LIMIT 20
