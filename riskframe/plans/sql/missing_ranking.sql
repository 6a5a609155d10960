-- Applicant columns with missing values, most missing first.
WITH p AS (
  SELECT 1 AS position, 'applicant_id' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE applicant_id IS NULL) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 2 AS position, 'serious_dlq_2yrs' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE serious_dlq_2yrs IS NULL) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 3 AS position, 'revolving_utilization' AS "column", 'double' AS data_type, count(*) FILTER (WHERE revolving_utilization IS NULL OR isnan(revolving_utilization)) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 4 AS position, 'age' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE age IS NULL) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 5 AS position, 'late_30_59_days' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE late_30_59_days IS NULL) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 6 AS position, 'debt_ratio' AS "column", 'double' AS data_type, count(*) FILTER (WHERE debt_ratio IS NULL OR isnan(debt_ratio)) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 7 AS position, 'monthly_income' AS "column", 'double' AS data_type, count(*) FILTER (WHERE monthly_income IS NULL OR isnan(monthly_income)) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 8 AS position, 'open_credit_lines' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE open_credit_lines IS NULL) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 9 AS position, 'late_90_days' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE late_90_days IS NULL) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 10 AS position, 'real_estate_loans' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE real_estate_loans IS NULL) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 11 AS position, 'late_60_89_days' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE late_60_89_days IS NULL) AS null_count, count(*) AS n_rows FROM borrowers
  UNION ALL
  SELECT 12 AS position, 'dependents' AS "column", 'double' AS data_type, count(*) FILTER (WHERE dependents IS NULL OR isnan(dependents)) AS null_count, count(*) AS n_rows FROM borrowers
)
SELECT "column", CAST(null_count AS BIGINT) AS null_count, round(1e2 * null_count / n_rows, 2) AS null_pct,
  CAST(row_number() OVER (ORDER BY null_count DESC, position) AS INTEGER) AS rank
FROM p WHERE null_count > 0
