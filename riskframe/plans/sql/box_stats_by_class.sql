-- Box-plot statistics per class of six features clipped at their overall p99.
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
l AS (
  SELECT 'revolving_utilization' AS feature, serious_dlq_2yrs AS label, CAST(revolving_utilization AS DOUBLE) AS v FROM b WHERE revolving_utilization IS NOT NULL
  UNION ALL
  SELECT 'debt_ratio' AS feature, serious_dlq_2yrs AS label, CAST(debt_ratio AS DOUBLE) AS v FROM b WHERE debt_ratio IS NOT NULL
  UNION ALL
  SELECT 'monthly_income' AS feature, serious_dlq_2yrs AS label, CAST(monthly_income AS DOUBLE) AS v FROM b WHERE monthly_income IS NOT NULL
  UNION ALL
  SELECT 'late_30_59_days' AS feature, serious_dlq_2yrs AS label, CAST(late_30_59_days AS DOUBLE) AS v FROM b WHERE late_30_59_days IS NOT NULL
  UNION ALL
  SELECT 'late_60_89_days' AS feature, serious_dlq_2yrs AS label, CAST(late_60_89_days AS DOUBLE) AS v FROM b WHERE late_60_89_days IS NOT NULL
  UNION ALL
  SELECT 'late_90_days' AS feature, serious_dlq_2yrs AS label, CAST(late_90_days AS DOUBLE) AS v FROM b WHERE late_90_days IS NOT NULL
),
p AS (SELECT feature, quantile_cont(v, 9.9e-1) AS p99 FROM l GROUP BY feature),
c AS (SELECT l.feature, l.label, CASE WHEN l.v > p.p99 THEN p.p99 ELSE l.v END AS v FROM l JOIN p ON l.feature = p.feature),
q AS (SELECT feature, label, count(*) AS n, quantile_cont(v, 2.5e-1) AS q1, quantile_cont(v, 5e-1) AS median,
             quantile_cont(v, 7.5e-1) AS q3 FROM c GROUP BY feature, label)
SELECT q.feature, q.label, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
  min(c.v) FILTER (WHERE c.v >= q.q1 - 1.5e0 * (q.q3 - q.q1)) AS whisker_low,
  max(c.v) FILTER (WHERE c.v <= q.q3 + 1.5e0 * (q.q3 - q.q1)) AS whisker_high,
  CAST(count(*) FILTER (WHERE c.v < q.q1 - 1.5e0 * (q.q3 - q.q1) OR c.v > q.q3 + 1.5e0 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN c ON q.feature = c.feature AND q.label = c.label
GROUP BY q.feature, q.label, q.n, q.q1, q.median, q.q3
