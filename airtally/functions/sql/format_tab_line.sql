SELECT origin || chr(9) || count(*) AS line
FROM filed GROUP BY origin
