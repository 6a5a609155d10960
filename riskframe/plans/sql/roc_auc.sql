-- Exact AUC per model version by counting (positive, negative) pairs.
WITH ev AS (
  SELECT DISTINCT log_id, model_version, age, score, outcome AS label
  FROM score_log
  WHERE score IS NOT NULL AND outcome IS NOT NULL
),
tot AS (
  SELECT model_version, count(*) AS n, sum(label) AS positives, count(*) - sum(label) AS negatives
  FROM ev GROUP BY model_version
),
pairs AS (
  SELECT p.model_version,
         avg(CASE WHEN p.score > q.score THEN 1e0 WHEN p.score = q.score THEN 5e-1 ELSE 0e0 END) AS auc
  FROM ev p JOIN ev q ON p.model_version = q.model_version AND p.label = 1 AND q.label = 0
  GROUP BY p.model_version
)
SELECT t.model_version, CAST(t.n AS BIGINT) AS n, CAST(t.positives AS BIGINT) AS positives,
       CAST(t.negatives AS BIGINT) AS negatives, pairs.auc
FROM tot t LEFT JOIN pairs ON t.model_version = pairs.model_version
