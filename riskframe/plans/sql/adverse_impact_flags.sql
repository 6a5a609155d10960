-- Age bands approved at under four fifths of the best band's rate.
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
)
SELECT s.model_version, s.age_group, s.approval_rate, b.best_rate,
  CASE WHEN b.best_rate <> 0 THEN s.approval_rate / b.best_rate END AS ratio,
  s.approval_rate < 8e-1 * b.best_rate AS flagged
FROM subm s JOIN (SELECT model_version, max(approval_rate) AS best_rate FROM subm GROUP BY model_version) b
  ON s.model_version = b.model_version
