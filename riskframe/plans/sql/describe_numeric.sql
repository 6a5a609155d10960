-- Summary statistics of every applicant column except the id.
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
  SELECT 'serious_dlq_2yrs' AS "column", CAST(count(serious_dlq_2yrs) AS BIGINT) AS count, avg(serious_dlq_2yrs) AS mean,
    CASE WHEN count(serious_dlq_2yrs) >= 2 THEN stddev_samp(serious_dlq_2yrs) END AS std, CAST(min(serious_dlq_2yrs) AS DOUBLE) AS min,
    quantile_cont(CAST(serious_dlq_2yrs AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(serious_dlq_2yrs AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(serious_dlq_2yrs AS DOUBLE), 7.5e-1) AS p75, CAST(max(serious_dlq_2yrs) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'revolving_utilization' AS "column", CAST(count(revolving_utilization) AS BIGINT) AS count, avg(revolving_utilization) AS mean,
    CASE WHEN count(revolving_utilization) >= 2 THEN stddev_samp(revolving_utilization) END AS std, CAST(min(revolving_utilization) AS DOUBLE) AS min,
    quantile_cont(CAST(revolving_utilization AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(revolving_utilization AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(revolving_utilization AS DOUBLE), 7.5e-1) AS p75, CAST(max(revolving_utilization) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'age' AS "column", CAST(count(age) AS BIGINT) AS count, avg(age) AS mean,
    CASE WHEN count(age) >= 2 THEN stddev_samp(age) END AS std, CAST(min(age) AS DOUBLE) AS min,
    quantile_cont(CAST(age AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(age AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(age AS DOUBLE), 7.5e-1) AS p75, CAST(max(age) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'late_30_59_days' AS "column", CAST(count(late_30_59_days) AS BIGINT) AS count, avg(late_30_59_days) AS mean,
    CASE WHEN count(late_30_59_days) >= 2 THEN stddev_samp(late_30_59_days) END AS std, CAST(min(late_30_59_days) AS DOUBLE) AS min,
    quantile_cont(CAST(late_30_59_days AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(late_30_59_days AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(late_30_59_days AS DOUBLE), 7.5e-1) AS p75, CAST(max(late_30_59_days) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'debt_ratio' AS "column", CAST(count(debt_ratio) AS BIGINT) AS count, avg(debt_ratio) AS mean,
    CASE WHEN count(debt_ratio) >= 2 THEN stddev_samp(debt_ratio) END AS std, CAST(min(debt_ratio) AS DOUBLE) AS min,
    quantile_cont(CAST(debt_ratio AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(debt_ratio AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(debt_ratio AS DOUBLE), 7.5e-1) AS p75, CAST(max(debt_ratio) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'monthly_income' AS "column", CAST(count(monthly_income) AS BIGINT) AS count, avg(monthly_income) AS mean,
    CASE WHEN count(monthly_income) >= 2 THEN stddev_samp(monthly_income) END AS std, CAST(min(monthly_income) AS DOUBLE) AS min,
    quantile_cont(CAST(monthly_income AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(monthly_income AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(monthly_income AS DOUBLE), 7.5e-1) AS p75, CAST(max(monthly_income) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'open_credit_lines' AS "column", CAST(count(open_credit_lines) AS BIGINT) AS count, avg(open_credit_lines) AS mean,
    CASE WHEN count(open_credit_lines) >= 2 THEN stddev_samp(open_credit_lines) END AS std, CAST(min(open_credit_lines) AS DOUBLE) AS min,
    quantile_cont(CAST(open_credit_lines AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(open_credit_lines AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(open_credit_lines AS DOUBLE), 7.5e-1) AS p75, CAST(max(open_credit_lines) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'late_90_days' AS "column", CAST(count(late_90_days) AS BIGINT) AS count, avg(late_90_days) AS mean,
    CASE WHEN count(late_90_days) >= 2 THEN stddev_samp(late_90_days) END AS std, CAST(min(late_90_days) AS DOUBLE) AS min,
    quantile_cont(CAST(late_90_days AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(late_90_days AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(late_90_days AS DOUBLE), 7.5e-1) AS p75, CAST(max(late_90_days) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'real_estate_loans' AS "column", CAST(count(real_estate_loans) AS BIGINT) AS count, avg(real_estate_loans) AS mean,
    CASE WHEN count(real_estate_loans) >= 2 THEN stddev_samp(real_estate_loans) END AS std, CAST(min(real_estate_loans) AS DOUBLE) AS min,
    quantile_cont(CAST(real_estate_loans AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(real_estate_loans AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(real_estate_loans AS DOUBLE), 7.5e-1) AS p75, CAST(max(real_estate_loans) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'late_60_89_days' AS "column", CAST(count(late_60_89_days) AS BIGINT) AS count, avg(late_60_89_days) AS mean,
    CASE WHEN count(late_60_89_days) >= 2 THEN stddev_samp(late_60_89_days) END AS std, CAST(min(late_60_89_days) AS DOUBLE) AS min,
    quantile_cont(CAST(late_60_89_days AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(late_60_89_days AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(late_60_89_days AS DOUBLE), 7.5e-1) AS p75, CAST(max(late_60_89_days) AS DOUBLE) AS max FROM b
UNION ALL
  SELECT 'dependents' AS "column", CAST(count(dependents) AS BIGINT) AS count, avg(dependents) AS mean,
    CASE WHEN count(dependents) >= 2 THEN stddev_samp(dependents) END AS std, CAST(min(dependents) AS DOUBLE) AS min,
    quantile_cont(CAST(dependents AS DOUBLE), 2.5e-1) AS p25, quantile_cont(CAST(dependents AS DOUBLE), 5e-1) AS p50,
    quantile_cont(CAST(dependents AS DOUBLE), 7.5e-1) AS p75, CAST(max(dependents) AS DOUBLE) AS max FROM b
