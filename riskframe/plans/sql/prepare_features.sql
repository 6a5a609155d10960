-- The 17 model features from raw applicants with the frozen statistics.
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
c AS (SELECT applicant_id, serious_dlq_2yrs,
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
  FROM b WHERE age > 0),
d AS (
  SELECT *, CAST(coalesce(late_30_59_days, 0) + coalesce(late_60_89_days, 0) + coalesce(late_90_days, 0) AS BIGINT) AS TotalDelinquencies
  FROM c
)
SELECT applicant_id, revolving_utilization, age, late_30_59_days, debt_ratio, monthly_income, open_credit_lines,
  late_90_days, real_estate_loans, late_60_89_days, dependents, MonthlyIncome_Missing, TotalDelinquencies,
  CAST(TotalDelinquencies > 0 AS TINYINT) AS HasDelinquency,
  CASE WHEN debt_ratio + 1 <> 0 THEN monthly_income / (debt_ratio + 1) END AS IncomeToDebtRatio,
  CASE WHEN dependents + 1 <> 0 THEN open_credit_lines / (dependents + 1) END AS OpenCreditPerDependent,
  CAST(CASE WHEN age > 0 AND age <= 30 THEN 0 WHEN age > 30 AND age <= 45 THEN 1
            WHEN age > 45 AND age <= 60 THEN 2 WHEN age > 60 AND age <= 120 THEN 3 END AS INTEGER) AS AgeBin,
  CAST(CASE WHEN revolving_utilization > -1e-2 AND revolving_utilization <= 2.5e-1 THEN 0
            WHEN revolving_utilization > 2.5e-1 AND revolving_utilization <= 5e-1 THEN 1
            WHEN revolving_utilization > 5e-1 AND revolving_utilization <= 7.5e-1 THEN 2
            WHEN revolving_utilization > 7.5e-1 AND revolving_utilization <= 1.01e0 THEN 3 END AS INTEGER) AS CreditUtilBucket
FROM d
