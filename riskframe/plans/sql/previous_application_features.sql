-- Earlier applications per applicant.
SELECT SK_ID_CURR, CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS prev_app_count,
    avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1e0 ELSE 0e0 END) AS prev_approved_ratio,
    avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1e0 ELSE 0e0 END) AS prev_refused_ratio,
    avg(AMT_CREDIT) AS prev_avg_credit, avg(AMT_ANNUITY) AS prev_avg_annuity
  FROM prior_applications GROUP BY SK_ID_CURR
