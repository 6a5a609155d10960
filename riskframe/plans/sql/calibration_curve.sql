-- Mean score and positive rate in ten right-closed score bins.
WITH ev AS (
  SELECT DISTINCT log_id, model_version, age, score, outcome AS label
  FROM score_log
  WHERE score IS NOT NULL AND outcome IS NOT NULL
),
b AS (
  SELECT *, CAST((score > 1e-1)::INT + (score > 2e-1)::INT + (score > 3e-1)::INT + (score > 4e-1)::INT
    + (score > 5e-1)::INT + (score > 6e-1)::INT + (score > 7e-1)::INT + (score > 8e-1)::INT
    + (score > 9e-1)::INT AS INTEGER) AS bin
  FROM ev
)
SELECT model_version, bin, CAST(count(*) AS BIGINT) AS count, avg(score) AS mean_predicted,
       avg(CAST(label AS DOUBLE)) AS fraction_positive
FROM b GROUP BY model_version, bin
