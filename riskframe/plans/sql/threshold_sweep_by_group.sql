-- Approval and default rates per model, age band and approval cut-off 0.05 .. 0.95.
WITH ev AS (
  SELECT DISTINCT log_id, model_version, score, outcome AS label,
    CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 45 THEN '31-45'
         WHEN age BETWEEN 46 AND 60 THEN '46-60' WHEN age BETWEEN 61 AND 120 THEN '61+'
         ELSE 'unknown' END AS age_group
  FROM score_log WHERE score IS NOT NULL AND outcome IS NOT NULL
),
cuts AS (SELECT round(i * 5e-2, 2) AS cut_off FROM range(1, 20) t(i)),
g AS (SELECT model_version, age_group, count(*) AS rows FROM ev GROUP BY 1, 2)
SELECT g.model_version, g.age_group, c.cut_off, CAST(g.rows AS BIGINT) AS rows,
  CAST(count(e.log_id) AS BIGINT) AS approved,
  CAST(count(e.log_id) AS DOUBLE) / g.rows AS approval_rate,
  CASE WHEN count(e.log_id) > 0 THEN CAST(sum(e.label) AS DOUBLE) / count(e.log_id) END AS default_rate_approved
FROM g CROSS JOIN cuts c
LEFT JOIN ev e ON e.model_version = g.model_version AND e.age_group = g.age_group AND e.score <= c.cut_off
GROUP BY g.model_version, g.age_group, c.cut_off, g.rows
