-- Age-band audit per model: metrics, tests before and after calibration, cut-offs.
WITH ev AS (
  SELECT DISTINCT log_id, model_version, age, score, outcome AS label, CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 45 THEN '31-45'
         WHEN age BETWEEN 46 AND 60 THEN '46-60' WHEN age BETWEEN 61 AND 120 THEN '61+'
         ELSE 'unknown' END AS age_group
  FROM score_log
  WHERE score IS NOT NULL AND outcome IS NOT NULL
),
sub AS (
  SELECT model_version, age_group, CAST(count(*) AS BIGINT) AS count, avg(CAST(label AS DOUBLE)) AS base_rate,
    round(avg(CASE WHEN score <= 3e-1 THEN 1e0 ELSE 0e0 END), 4) AS approval_rate,
    round(avg(score), 4) AS avg_score
  FROM ev GROUP BY model_version, age_group
),
gpairs AS (
  SELECT p.model_version, p.age_group,
    avg(CASE WHEN p.score > q.score THEN 1e0 WHEN p.score = q.score THEN 5e-1 ELSE 0e0 END) AS auc
  FROM ev p JOIN ev q ON p.model_version = q.model_version AND p.age_group = q.age_group
    AND p.label = 1 AND q.label = 0
  GROUP BY p.model_version, p.age_group
),
subm AS (
  SELECT sub.model_version, sub.age_group, count, base_rate,
    CASE WHEN count >= 10 THEN round(gpairs.auc, 4) END AS auc, approval_rate, avg_score
  FROM sub LEFT JOIN gpairs ON sub.model_version = gpairs.model_version AND sub.age_group = gpairs.age_group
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
),
bf AS (
  SELECT model_version,
    round(CASE WHEN max(approval_rate) > 0 THEN min(approval_rate) / max(approval_rate) ELSE 0e0 END, 4) AS di_before,
    round(max(approval_rate) - min(approval_rate), 4) AS gap_before
  FROM subm GROUP BY model_version
)
SELECT s.model_version, s.age_group, s.count, s.base_rate, s.auc, s.approval_rate, s.avg_score,
  a.cut_off, a.approval_rate_after, bf.di_before, bf.gap_before,
  round(CASE WHEN d.best > 0 THEN d.worst / d.best ELSE 0e0 END, 4) AS di_after,
  round(d.best - d.worst, 4) AS gap_after,
  bf.di_before < 8e-1 OR bf.gap_before > 1.5e-1 AS bias_detected,
  round(CASE WHEN d.best > 0 THEN d.worst / d.best ELSE 0e0 END, 4) >= 8e-1 AND round(d.best - d.worst, 4) <= 1.5e-1 AS passes_after
FROM subm s
JOIN after a ON s.model_version = a.model_version AND s.age_group = a.age_group
JOIN bf ON s.model_version = bf.model_version
JOIN di_a d ON s.model_version = d.model_version
