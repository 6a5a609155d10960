WITH h AS (
  SELECT 'instalment_payments' AS source, SK_ID_CURR FROM instalment_payments
  UNION ALL SELECT 'card_statements', SK_ID_CURR FROM card_statements
  UNION ALL SELECT 'pos_cash_balances', SK_ID_CURR FROM pos_cash_balances
  UNION ALL SELECT 'prior_applications', SK_ID_CURR FROM prior_applications
  UNION ALL SELECT 'bureau_records', SK_ID_CURR FROM bureau_records
),
different AS (
  SELECT 'instalment_payments' AS source, count(*) AS n FROM (SELECT DISTINCT * FROM instalment_payments)
  UNION ALL SELECT 'card_statements', count(*) FROM (SELECT DISTINCT * FROM card_statements)
  UNION ALL SELECT 'pos_cash_balances', count(*) FROM (SELECT DISTINCT * FROM pos_cash_balances)
  UNION ALL SELECT 'prior_applications', count(*) FROM (SELECT DISTINCT * FROM prior_applications)
  UNION ALL SELECT 'bureau_records', count(*) FROM (SELECT DISTINCT * FROM bureau_records)
),
s AS (SELECT source, n FROM different UNION ALL SELECT 'any', sum(n) FROM different),
r AS (SELECT source, SK_ID_CURR FROM h UNION ALL SELECT 'any', SK_ID_CURR FROM h),
c AS (
  SELECT s.source, a.TARGET, EXISTS (SELECT 1 FROM r WHERE r.source = s.source AND r.SK_ID_CURR = a.SK_ID_CURR) AS covered
  FROM s, loan_applications a
)
SELECT s.source,
  CAST((SELECT count(*) FROM r WHERE r.source = s.source) AS BIGINT) AS "rows",
  CAST((SELECT count(*) FROM r WHERE r.source = s.source) - s.n AS BIGINT) AS copies,
  CAST((SELECT count(*) FROM r WHERE r.source = s.source
        AND NOT EXISTS (SELECT 1 FROM loan_applications a WHERE a.SK_ID_CURR = r.SK_ID_CURR)) AS BIGINT) AS unmatched_rows,
  CAST(count(*) FILTER (WHERE covered) AS BIGINT) AS covered,
  avg(CAST(covered AS INT)) AS coverage,
  avg(TARGET) FILTER (WHERE covered) AS covered_default_rate,
  avg(TARGET) FILTER (WHERE NOT covered) AS uncovered_default_rate
FROM s JOIN c ON c.source = s.source
GROUP BY s.source, s.n
