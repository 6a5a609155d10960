-- Pairwise-complete Pearson correlation of every ordered column pair.
WITH b AS (
  SELECT row_number() OVER () AS r,
    CAST(serious_dlq_2yrs AS DOUBLE) AS serious_dlq_2yrs,
    revolving_utilization,
    CAST(age AS DOUBLE) AS age,
    CAST(late_30_59_days AS DOUBLE) AS late_30_59_days,
    debt_ratio,
    monthly_income,
    CAST(open_credit_lines AS DOUBLE) AS open_credit_lines,
    CAST(late_90_days AS DOUBLE) AS late_90_days,
    CAST(real_estate_loans AS DOUBLE) AS real_estate_loans,
    CAST(late_60_89_days AS DOUBLE) AS late_60_89_days,
    dependents
  FROM borrowers
), l AS (
  SELECT r, c, CASE WHEN NOT isnan(v) THEN v END AS v
  FROM (UNPIVOT b ON COLUMNS(* EXCLUDE (r)) INTO NAME c VALUE v)
), names AS (
  SELECT column_name AS c FROM (DESCRIBE b) WHERE column_name <> 'r'
), m AS (
  SELECT x.c AS col_a, y.c AS col_b, count(*) AS n,
    regr_sxx(y.v, x.v) AS sxx, regr_syy(y.v, x.v) AS syy, regr_sxy(y.v, x.v) AS sxy
  FROM l x JOIN l y USING (r)
  WHERE x.v IS NOT NULL AND y.v IS NOT NULL
  GROUP BY x.c, y.c
)
SELECT a.c AS col_a, b.c AS col_b, coalesce(n, 0) AS n,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr
FROM names a CROSS JOIN names b
LEFT JOIN m ON m.col_a = a.c AND m.col_b = b.c
