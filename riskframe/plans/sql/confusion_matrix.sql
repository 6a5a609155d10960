-- Confusion counts per model version with class 1 predicted above 0.5.
WITH ev AS (
  SELECT DISTINCT log_id, model_version, age, score, outcome AS label
  FROM score_log
  WHERE score IS NOT NULL AND outcome IS NOT NULL
)
SELECT model_version,
  CAST(count(*) FILTER (WHERE score > 5e-1 AND label = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE score > 5e-1 AND label = 0) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE score <= 5e-1 AND label = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE score <= 5e-1 AND label = 1) AS BIGINT) AS fn
FROM ev GROUP BY model_version
