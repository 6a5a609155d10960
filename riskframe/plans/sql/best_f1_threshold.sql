-- The threshold with the largest F1 per model version, the lowest on ties.
WITH ev AS (
  SELECT DISTINCT log_id, model_version, age, score, outcome AS label
  FROM score_log
  WHERE score IS NOT NULL AND outcome IS NOT NULL
),
t AS (SELECT DISTINCT model_version, score AS threshold FROM ev),
pos AS (SELECT model_version, sum(label) AS p FROM ev GROUP BY model_version HAVING sum(label) > 0),
pts AS (
  SELECT t.model_version, t.threshold,
    CAST(sum(e.label) AS DOUBLE) / count(*) AS precision,
    CAST(sum(e.label) AS DOUBLE) / max(pos.p) AS recall
  FROM t JOIN pos ON t.model_version = pos.model_version
  JOIN ev e ON e.model_version = t.model_version AND e.score >= t.threshold
  GROUP BY t.model_version, t.threshold
),
f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-12) AS f1 FROM pts),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold) AS rn FROM f)
SELECT model_version, threshold, f1, precision, recall FROM r WHERE rn = 1
