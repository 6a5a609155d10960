-- Applicants cleaned with statistics learned from the kept rows.
WITH b AS (
  SELECT applicant_id, serious_dlq_2yrs,
    CASE WHEN isnan(revolving_utilization) THEN NULL ELSE revolving_utilization END AS revolving_utilization,
    age, late_30_59_days,
    CASE WHEN isnan(debt_ratio) THEN NULL ELSE debt_ratio END AS debt_ratio,
    CASE WHEN isnan(monthly_income) THEN NULL ELSE monthly_income END AS monthly_income,
    open_credit_lines, late_90_days, real_estate_loans, late_60_89_days,
    CASE WHEN isnan(dependents) THEN NULL ELSE dependents END AS dependents
  FROM borrowers
),
k AS (SELECT * FROM b WHERE age > 0),
md AS (
  SELECT dependents FROM k WHERE dependents IS NOT NULL
  GROUP BY dependents ORDER BY count(*) DESC, dependents LIMIT 1
),
s AS (
  SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM b) AS rows_in,
    (SELECT CAST(count(*) AS BIGINT) FROM k) AS rows_kept,
    (SELECT CAST(count(*) AS BIGINT) FROM k WHERE monthly_income IS NULL) AS income_missing,
    coalesce((SELECT quantile_cont(monthly_income, 5e-1) FROM k), 0e0) AS income_fill,
    coalesce((SELECT dependents FROM md), 0e0) AS dependents_fill,
    (SELECT quantile_cont(debt_ratio, 9.9e-1) FROM k) AS debt_cap
)
SELECT applicant_id, serious_dlq_2yrs,
    CASE WHEN revolving_utilization > 1e0 THEN 1e0 ELSE revolving_utilization END AS revolving_utilization,
    age,
    CASE WHEN late_30_59_days > 15 THEN 15 ELSE late_30_59_days END AS late_30_59_days,
    CASE WHEN debt_ratio > s.debt_cap THEN s.debt_cap ELSE debt_ratio END AS debt_ratio,
    coalesce(monthly_income, s.income_fill) AS monthly_income,
    open_credit_lines,
    CASE WHEN late_90_days > 15 THEN 15 ELSE late_90_days END AS late_90_days,
    real_estate_loans,
    CASE WHEN late_60_89_days > 15 THEN 15 ELSE late_60_89_days END AS late_60_89_days,
    coalesce(dependents, s.dependents_fill) AS dependents,
    CAST(monthly_income IS NULL AS TINYINT) AS MonthlyIncome_Missing
  FROM k, s
