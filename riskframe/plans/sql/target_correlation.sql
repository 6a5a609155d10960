-- Correlation of each feature with the default label, ranked.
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
t AS (
  SELECT 0 AS pos, 'revolving_utilization' AS feature,
    CASE WHEN regr_count(CAST(revolving_utilization AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(revolving_utilization AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(revolving_utilization AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(revolving_utilization AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(revolving_utilization AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(revolving_utilization AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
  UNION ALL
  SELECT 1 AS pos, 'age' AS feature,
    CASE WHEN regr_count(CAST(age AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(age AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(age AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(age AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(age AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(age AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
  UNION ALL
  SELECT 2 AS pos, 'late_30_59_days' AS feature,
    CASE WHEN regr_count(CAST(late_30_59_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(late_30_59_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(late_30_59_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(late_30_59_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(late_30_59_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(late_30_59_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
  UNION ALL
  SELECT 3 AS pos, 'debt_ratio' AS feature,
    CASE WHEN regr_count(CAST(debt_ratio AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(debt_ratio AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(debt_ratio AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(debt_ratio AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(debt_ratio AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(debt_ratio AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
  UNION ALL
  SELECT 4 AS pos, 'monthly_income' AS feature,
    CASE WHEN regr_count(CAST(monthly_income AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(monthly_income AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(monthly_income AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(monthly_income AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(monthly_income AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(monthly_income AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
  UNION ALL
  SELECT 5 AS pos, 'open_credit_lines' AS feature,
    CASE WHEN regr_count(CAST(open_credit_lines AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(open_credit_lines AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(open_credit_lines AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(open_credit_lines AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(open_credit_lines AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(open_credit_lines AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
  UNION ALL
  SELECT 6 AS pos, 'late_90_days' AS feature,
    CASE WHEN regr_count(CAST(late_90_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(late_90_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(late_90_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(late_90_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(late_90_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(late_90_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
  UNION ALL
  SELECT 7 AS pos, 'real_estate_loans' AS feature,
    CASE WHEN regr_count(CAST(real_estate_loans AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(real_estate_loans AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(real_estate_loans AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(real_estate_loans AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(real_estate_loans AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(real_estate_loans AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
  UNION ALL
  SELECT 8 AS pos, 'late_60_89_days' AS feature,
    CASE WHEN regr_count(CAST(late_60_89_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(late_60_89_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(late_60_89_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(late_60_89_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(late_60_89_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(late_60_89_days AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
  UNION ALL
  SELECT 9 AS pos, 'dependents' AS feature,
    CASE WHEN regr_count(CAST(dependents AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) >= 2 AND regr_sxx(CAST(dependents AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0 AND regr_syy(CAST(dependents AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) > 0
      THEN regr_sxy(CAST(dependents AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) / sqrt(regr_sxx(CAST(dependents AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE)) * regr_syy(CAST(dependents AS DOUBLE), CAST(serious_dlq_2yrs AS DOUBLE))) END AS corr
  FROM b
)
SELECT feature, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, pos) AS INTEGER) AS rank FROM t
