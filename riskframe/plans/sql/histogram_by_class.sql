-- Age density histogram per class, 50 equal-width bins over each class's own range.
WITH r AS (SELECT serious_dlq_2yrs AS label, CAST(age AS DOUBLE) AS v FROM borrowers WHERE age IS NOT NULL),
g0 AS (SELECT label, min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM r GROUP BY label),
g AS (SELECT label, n, CASE WHEN hi0 = lo0 THEN lo0 - 5e-1 ELSE lo0 END AS lo,
             CASE WHEN hi0 = lo0 THEN hi0 + 5e-1 ELSE hi0 END AS hi FROM g0),
c AS (
  SELECT r.label, CAST(least(greatest(floor((r.v - g.lo) * 50 / (g.hi - g.lo)), 0), 49) AS INTEGER) AS bin, count(*) AS cnt
  FROM r JOIN g ON r.label = g.label GROUP BY 1, 2
),
grid AS (SELECT g.*, CAST(i AS INTEGER) AS bin FROM g, range(0, 50) t(i))
SELECT grid.label, grid.bin, grid.lo + grid.bin * (grid.hi - grid.lo) / 50 AS bin_start,
  grid.lo + (grid.bin + 1) * (grid.hi - grid.lo) / 50 AS bin_end,
  CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
  coalesce(c.cnt, 0) / (grid.n * (grid.hi - grid.lo) / 50) AS density
FROM grid LEFT JOIN c ON grid.label = c.label AND grid.bin = c.bin
