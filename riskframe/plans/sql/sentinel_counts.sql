-- Past-due sentinel codes 96 and 98 per column.
SELECT 'late_30_59_days' AS "column", CAST(count(*) FILTER (WHERE late_30_59_days = 96) AS BIGINT) AS n_96, CAST(count(*) FILTER (WHERE late_30_59_days = 98) AS BIGINT) AS n_98,
  CAST(count(*) FILTER (WHERE late_30_59_days IN (96, 98)) AS BIGINT) AS n_sentinel FROM borrowers
UNION ALL
SELECT 'late_60_89_days' AS "column", CAST(count(*) FILTER (WHERE late_60_89_days = 96) AS BIGINT) AS n_96, CAST(count(*) FILTER (WHERE late_60_89_days = 98) AS BIGINT) AS n_98,
  CAST(count(*) FILTER (WHERE late_60_89_days IN (96, 98)) AS BIGINT) AS n_sentinel FROM borrowers
UNION ALL
SELECT 'late_90_days' AS "column", CAST(count(*) FILTER (WHERE late_90_days = 96) AS BIGINT) AS n_96, CAST(count(*) FILTER (WHERE late_90_days = 98) AS BIGINT) AS n_98,
  CAST(count(*) FILTER (WHERE late_90_days IN (96, 98)) AS BIGINT) AS n_sentinel FROM borrowers
