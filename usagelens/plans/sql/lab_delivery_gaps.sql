-- Calendar months missing inside each lab's span of valid months.
, months AS (
    SELECT DISTINCT Entity, Month FROM gold WHERE regexp_full_match(Month, '\d{4}-(0[1-9]|1[0-2])')
),
pairs AS (
    SELECT Entity, Month, lead(Month) OVER (PARTITION BY Entity ORDER BY Month) AS Next_Month FROM months
)
SELECT Entity, Month AS Month_Before, Next_Month AS Month_After,
    CAST(date_diff('month', CAST(Month || '-01' AS DATE), CAST(Next_Month || '-01' AS DATE)) - 1 AS BIGINT) AS Missing_Months
FROM pairs
WHERE Next_Month IS NOT NULL
  AND date_diff('month', CAST(Month || '-01' AS DATE), CAST(Next_Month || '-01' AS DATE)) > 1
ORDER BY Entity NULLS LAST, Month_Before
