-- Least approval cut-off per model and age band reaching the fairness target.
WITH ev AS (
  SELECT DISTINCT log_id, model_version, age, score, outcome AS label, CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 45 THEN '31-45'
         WHEN age BETWEEN 46 AND 60 THEN '46-60' WHEN age BETWEEN 61 AND 120 THEN '61+'
         ELSE 'unknown' END AS age_group
  FROM score_log
  WHERE score IS NOT NULL AND outcome IS NOT NULL
),
rates AS (
  SELECT model_version, age_group, avg(CASE WHEN score <= 3e-1 THEN 1e0 ELSE 0e0 END) AS rate_before, count(*) AS n
  FROM ev GROUP BY model_version, age_group
),
tgt AS (
  SELECT r.*, greatest(8e-1 * b.best, b.best - 1.4e-1) AS target
  FROM rates r JOIN (SELECT model_version, max(rate_before) AS best FROM rates GROUP BY model_version) b
    ON r.model_version = b.model_version
),
cum AS (
  SELECT e.model_version, e.age_group, e.score,
    count(*) OVER (PARTITION BY e.model_version, e.age_group ORDER BY e.score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM ev e
),
least_s AS (
  SELECT cum.model_version, cum.age_group, min(cum.score) AS s
  FROM cum JOIN tgt ON cum.model_version = tgt.model_version AND cum.age_group = tgt.age_group
  WHERE CAST(cum.c AS DOUBLE) / tgt.n >= tgt.target
  GROUP BY cum.model_version, cum.age_group
),
ft AS (
  SELECT tgt.model_version, tgt.age_group, tgt.rate_before, tgt.target,
    CASE WHEN tgt.rate_before >= tgt.target THEN 3e-1 ELSE round(least_s.s, 6) END AS cut_off
  FROM tgt LEFT JOIN least_s ON tgt.model_version = least_s.model_version AND tgt.age_group = least_s.age_group
),
after AS (
  SELECT ft.model_version, ft.age_group, ft.cut_off,
    round(avg(CASE WHEN e.score <= ft.cut_off THEN 1e0 ELSE 0e0 END), 4) AS approval_rate_after
  FROM ft JOIN ev e ON e.model_version = ft.model_version AND e.age_group = ft.age_group
  GROUP BY ft.model_version, ft.age_group, ft.cut_off
),
di_a AS (
  SELECT model_version, max(approval_rate_after) AS best, min(approval_rate_after) AS worst FROM after GROUP BY model_version
)
SELECT model_version, age_group, rate_before, target, cut_off FROM ft
