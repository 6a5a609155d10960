-- Payment timeliness and completeness per applicant.
SELECT SK_ID_CURR, CAST(count(delay) AS BIGINT) AS inst_count, avg(delay) AS inst_avg_delay,
    max(delay) AS inst_max_delay,
    avg(CASE WHEN delay > 0 THEN 1e0 ELSE 0e0 END) AS inst_late_ratio,
    avg(CASE WHEN delay < -5 THEN 1e0 ELSE 0e0 END) AS inst_early_ratio,
    avg(paid) AS inst_avg_payment_ratio,
    avg(CASE WHEN paid < 9.5e-1 THEN 1e0 ELSE 0e0 END) AS inst_underpaid_ratio
  FROM (SELECT SK_ID_CURR, DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS delay,
               CASE WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT END AS paid
        FROM instalment_payments)
  GROUP BY SK_ID_CURR
