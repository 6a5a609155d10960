-- Applicants cleaned with the frozen statistics.
WITH b AS (
  SELECT applicant_id, serious_dlq_2yrs,
    CASE WHEN isnan(revolving_utilization) THEN NULL ELSE revolving_utilization END AS revolving_utilization,
    age, late_30_59_days,
    CASE WHEN isnan(debt_ratio) THEN NULL ELSE debt_ratio END AS debt_ratio,
    CASE WHEN isnan(monthly_income) THEN NULL ELSE monthly_income END AS monthly_income,
    open_credit_lines, late_90_days, real_estate_loans, late_60_89_days,
    CASE WHEN isnan(dependents) THEN NULL ELSE dependents END AS dependents
  FROM borrowers
)
SELECT applicant_id, serious_dlq_2yrs,
    CASE WHEN revolving_utilization > 1e0 THEN 1e0 ELSE revolving_utilization END AS revolving_utilization,
    age,
    CASE WHEN late_30_59_days > 15 THEN 15 ELSE late_30_59_days END AS late_30_59_days,
    CASE WHEN debt_ratio > 4.97908e3 THEN 4.97908e3 ELSE debt_ratio END AS debt_ratio,
    coalesce(monthly_income, 5.4e3) AS monthly_income,
    open_credit_lines,
    CASE WHEN late_90_days > 15 THEN 15 ELSE late_90_days END AS late_90_days,
    real_estate_loans,
    CASE WHEN late_60_89_days > 15 THEN 15 ELSE late_60_89_days END AS late_60_89_days,
    coalesce(dependents, 0e0) AS dependents,
    CAST(monthly_income IS NULL AS TINYINT) AS MonthlyIncome_Missing
  FROM b WHERE age > 0
