-- Counts of the anomalies cleaning treats.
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
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE age = 0) AS BIGINT) AS age_zero,
  CAST(count(*) FILTER (WHERE revolving_utilization > 1) AS BIGINT) AS util_over_1,
  CAST(count(*) FILTER (WHERE debt_ratio > 10) AS BIGINT) AS debt_over_10,
  CAST(count(*) FILTER (WHERE late_30_59_days >= 96 OR late_60_89_days >= 96 OR late_90_days >= 96) AS BIGINT) AS pastdue_sentinel
FROM b
