-- Quality metrics of model version 'gbt-2026.01'.
WITH ev AS (
  SELECT DISTINCT log_id, model_version, age, score, outcome AS label
  FROM score_log
  WHERE score IS NOT NULL AND outcome IS NOT NULL
),
m AS (
  SELECT model_version, count(*) AS n,
    count(*) FILTER (WHERE score > 5e-1 AND label = 1) AS tp,
    count(*) FILTER (WHERE score > 5e-1 AND label = 0) AS fp,
    count(*) FILTER (WHERE score <= 5e-1 AND label = 0) AS tn,
    count(*) FILTER (WHERE score <= 5e-1 AND label = 1) AS fn,
    avg((score - label) * (score - label)) AS brier_score
  FROM ev GROUP BY model_version
),
pairs AS (
  SELECT p.model_version,
         avg(CASE WHEN p.score > q.score THEN 1e0 WHEN p.score = q.score THEN 5e-1 ELSE 0e0 END) AS auc
  FROM ev p JOIN ev q ON p.model_version = q.model_version AND p.label = 1 AND q.label = 0
  GROUP BY p.model_version
),
pr AS (
  SELECT m.*, pairs.auc AS auc_roc,
    CASE WHEN tp + fp = 0 THEN 0e0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0e0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
  FROM m LEFT JOIN pairs ON m.model_version = pairs.model_version
),
metrics AS (
  SELECT model_version, CAST(n AS BIGINT) AS n, auc_roc, precision, recall,
    CASE WHEN precision + recall = 0 THEN 0e0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
    CAST(tp + tn AS DOUBLE) / n AS accuracy, brier_score
  FROM pr
)
SELECT * FROM metrics WHERE model_version = 'gbt-2026.01'
