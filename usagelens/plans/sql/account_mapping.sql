-- How each delivered account name is split.
SELECT
    UserName,
    lower(trim(UserName, ' ')) AS UserName_Raw,
    CASE WHEN contains(lower(trim(UserName, ' ')), chr(92)) THEN upper(split_part(lower(trim(UserName, ' ')), chr(92), 1)) ELSE 'UNKNOWN' END AS Domain,
    CASE WHEN contains(lower(trim(UserName, ' ')), chr(92)) THEN split_part(lower(trim(UserName, ' ')), chr(92), 2) ELSE lower(trim(UserName, ' ')) END AS UserName_Clean,
    coalesce(starts_with(lower(trim(UserName, ' ')), 'nt service'), false) AS IsSystemAccount,
    count(*) AS row_count
FROM bronze
GROUP BY UserName
ORDER BY UserName NULLS LAST
