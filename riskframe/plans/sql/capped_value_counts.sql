-- Past-due value frequencies after capping at 10.
SELECT 'late_30_59_days' AS "column", CAST(CASE WHEN late_30_59_days > 10 THEN 10 ELSE late_30_59_days END AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS count FROM borrowers WHERE late_30_59_days IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'late_60_89_days' AS "column", CAST(CASE WHEN late_60_89_days > 10 THEN 10 ELSE late_60_89_days END AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS count FROM borrowers WHERE late_60_89_days IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'late_90_days' AS "column", CAST(CASE WHEN late_90_days > 10 THEN 10 ELSE late_90_days END AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS count FROM borrowers WHERE late_90_days IS NOT NULL GROUP BY 2
