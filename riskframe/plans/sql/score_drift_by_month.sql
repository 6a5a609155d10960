-- Population stability of each model's monthly score distribution against its first month.
WITH r AS (
  SELECT DISTINCT log_id, model_version, score, strftime(timezone('UTC', scored_at), '%Y-%m') AS month
  FROM score_log WHERE score IS NOT NULL
),
b AS (
  SELECT *, CAST((score > 1e-1)::INT + (score > 2e-1)::INT + (score > 3e-1)::INT + (score > 4e-1)::INT
    + (score > 5e-1)::INT + (score > 6e-1)::INT + (score > 7e-1)::INT + (score > 8e-1)::INT
    + (score > 9e-1)::INT AS INTEGER) AS bin
  FROM r
),
t AS (SELECT model_version, month, count(*) AS n FROM b GROUP BY 1, 2),
c AS (SELECT model_version, month, bin, count(*) AS c FROM b GROUP BY 1, 2, 3),
g AS (SELECT t.model_version, t.month, t.n, CAST(i AS INTEGER) AS bin FROM t, range(0, 10) x(i)),
s AS (
  SELECT g.model_version, g.month, g.n, g.bin,
    greatest(coalesce(CAST(c.c AS DOUBLE) / g.n, 0e0), 1e-4) AS share
  FROM g LEFT JOIN c ON g.model_version = c.model_version AND g.month = c.month AND g.bin = c.bin
),
f AS (SELECT model_version, min(month) AS first FROM t GROUP BY 1),
e AS (SELECT s.model_version, s.bin, s.share AS e FROM s JOIN f ON s.model_version = f.model_version AND s.month = f.first)
SELECT s.model_version, s.month, CAST(max(s.n) AS BIGINT) AS rows,
  sum((s.share - e.e) * ln(s.share / e.e)) AS psi
FROM s JOIN e ON s.model_version = e.model_version AND s.bin = e.bin
GROUP BY s.model_version, s.month
