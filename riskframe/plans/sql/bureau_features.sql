-- Other lenders' credits per applicant.
SELECT SK_ID_CURR, CAST(count(DISTINCT SK_ID_BUREAU) AS BIGINT) AS bureau_count,
    avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1e0 ELSE 0e0 END) AS bureau_active_ratio,
    avg(CASE WHEN CREDIT_DAY_OVERDUE > 0 THEN 1e0 ELSE 0e0 END) AS bureau_overdue_ratio,
    avg(AMT_CREDIT_SUM) AS bureau_avg_credit, max(AMT_CREDIT_MAX_OVERDUE) AS bureau_max_overdue_amt,
    avg(AMT_CREDIT_SUM_DEBT) AS bureau_avg_debt
  FROM bureau_records GROUP BY SK_ID_CURR
