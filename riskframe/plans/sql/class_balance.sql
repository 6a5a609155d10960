-- Applicants per default label with share and imbalance ratio.
WITH c AS (SELECT serious_dlq_2yrs AS label, count(*) AS n FROM borrowers GROUP BY serious_dlq_2yrs),
t AS (SELECT sum(n) AS total, sum(n) FILTER (WHERE label = 0) AS neg, sum(n) FILTER (WHERE label = 1) AS pos FROM c)
SELECT label, CAST(n AS BIGINT) AS count, 1e2 * n / total AS pct,
  CAST(CASE WHEN pos > 0 THEN floor(coalesce(neg, 0) / pos) END AS BIGINT) AS imbalance_ratio
FROM c, t
