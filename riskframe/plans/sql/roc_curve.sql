-- ROC points from (0, 0) through each distinct score, dropping collinear interior points.
WITH ev AS (
  SELECT DISTINCT log_id, model_version, age, score, outcome AS label
  FROM score_log
  WHERE score IS NOT NULL AND outcome IS NOT NULL
),
tot AS (SELECT model_version, sum(label) AS p, count(*) - sum(label) AS n FROM ev GROUP BY model_version
        HAVING sum(label) > 0 AND count(*) - sum(label) > 0),
t AS (SELECT DISTINCT model_version, score AS threshold FROM ev),
c AS (
  SELECT t.model_version, t.threshold, sum(e.label) AS tp, count(*) - sum(e.label) AS fp
  FROM t JOIN ev e ON e.model_version = t.model_version AND e.score >= t.threshold
  GROUP BY t.model_version, t.threshold
),
allc AS (
  SELECT model_version, threshold, tp, fp FROM c WHERE model_version IN (SELECT model_version FROM tot)
  UNION ALL SELECT model_version, NULL, 0, 0 FROM tot
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY threshold DESC NULLS FIRST) AS idx,
    count(*) OVER (PARTITION BY model_version) AS k
  FROM allc
),
nb AS (
  SELECT *, lag(tp) OVER w AS tp_p, lead(tp) OVER w AS tp_n, lag(fp) OVER w AS fp_p, lead(fp) OVER w AS fp_n
  FROM o WINDOW w AS (PARTITION BY model_version ORDER BY idx)
),
kept AS (
  SELECT * FROM nb
  WHERE idx = 1 OR idx = k OR NOT (tp_p - 2 * tp + tp_n = 0 AND fp_p - 2 * fp + fp_n = 0)
)
SELECT kept.model_version, CAST(row_number() OVER (PARTITION BY kept.model_version ORDER BY idx) - 1 AS INTEGER) AS point,
  threshold, CAST(fp AS DOUBLE) / tot.n AS fpr, CAST(tp AS DOUBLE) / tot.p AS tpr
FROM kept JOIN tot ON kept.model_version = tot.model_version
