-- The 32 history features of every applicant with any history.
WITH i AS (SELECT SK_ID_CURR, CAST(count(delay) AS BIGINT) AS inst_count, avg(delay) AS inst_avg_delay,
    max(delay) AS inst_max_delay,
    avg(CASE WHEN delay > 0 THEN 1e0 ELSE 0e0 END) AS inst_late_ratio,
    avg(CASE WHEN delay < -5 THEN 1e0 ELSE 0e0 END) AS inst_early_ratio,
    avg(paid) AS inst_avg_payment_ratio,
    avg(CASE WHEN paid < 9.5e-1 THEN 1e0 ELSE 0e0 END) AS inst_underpaid_ratio
  FROM (SELECT SK_ID_CURR, DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS delay,
               CASE WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT END AS paid
        FROM instalment_payments)
  GROUP BY SK_ID_CURR),
c AS (SELECT SK_ID_CURR, CAST(count(MONTHS_BALANCE) AS BIGINT) AS cc_months,
    avg(util) AS cc_avg_utilization, max(util) AS cc_max_utilization,
    avg(AMT_BALANCE) AS cc_avg_balance, avg(AMT_DRAWINGS_CURRENT) AS cc_avg_drawings,
    avg(AMT_DRAWINGS_ATM_CURRENT) AS cc_avg_atm_drawings, avg(AMT_PAYMENT_CURRENT) AS cc_avg_payment,
    CAST(max(SK_DPD) AS BIGINT) AS cc_max_dpd, avg(SK_DPD) AS cc_avg_dpd
  FROM (SELECT *, CASE WHEN AMT_CREDIT_LIMIT_ACTUAL <> 0 THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END AS util
        FROM card_statements)
  GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, CAST(count(MONTHS_BALANCE) AS BIGINT) AS pos_months,
    avg(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1e0 ELSE 0e0 END) AS pos_completed_ratio,
    CAST(max(SK_DPD) AS BIGINT) AS pos_max_dpd, avg(SK_DPD) AS pos_avg_dpd,
    avg(CNT_INSTALMENT_FUTURE) AS pos_avg_instalments_left
  FROM pos_cash_balances GROUP BY SK_ID_CURR),
v AS (SELECT SK_ID_CURR, CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS prev_app_count,
    avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1e0 ELSE 0e0 END) AS prev_approved_ratio,
    avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1e0 ELSE 0e0 END) AS prev_refused_ratio,
    avg(AMT_CREDIT) AS prev_avg_credit, avg(AMT_ANNUITY) AS prev_avg_annuity
  FROM prior_applications GROUP BY SK_ID_CURR),
b AS (SELECT SK_ID_CURR, CAST(count(DISTINCT SK_ID_BUREAU) AS BIGINT) AS bureau_count,
    avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1e0 ELSE 0e0 END) AS bureau_active_ratio,
    avg(CASE WHEN CREDIT_DAY_OVERDUE > 0 THEN 1e0 ELSE 0e0 END) AS bureau_overdue_ratio,
    avg(AMT_CREDIT_SUM) AS bureau_avg_credit, max(AMT_CREDIT_MAX_OVERDUE) AS bureau_max_overdue_amt,
    avg(AMT_CREDIT_SUM_DEBT) AS bureau_avg_debt
  FROM bureau_records GROUP BY SK_ID_CURR),
k AS (SELECT SK_ID_CURR FROM i UNION SELECT SK_ID_CURR FROM c UNION SELECT SK_ID_CURR FROM p
      UNION SELECT SK_ID_CURR FROM v UNION SELECT SK_ID_CURR FROM b),
alt AS (
  SELECT k.SK_ID_CURR,
    i.inst_count, i.inst_avg_delay, i.inst_max_delay, i.inst_late_ratio, i.inst_early_ratio,
    i.inst_avg_payment_ratio, i.inst_underpaid_ratio,
    c.cc_months, c.cc_avg_utilization, c.cc_max_utilization, c.cc_avg_balance, c.cc_avg_drawings,
    c.cc_avg_atm_drawings, c.cc_avg_payment, c.cc_max_dpd, c.cc_avg_dpd,
    p.pos_months, p.pos_completed_ratio, p.pos_max_dpd, p.pos_avg_dpd, p.pos_avg_instalments_left,
    v.prev_app_count, v.prev_approved_ratio, v.prev_refused_ratio, v.prev_avg_credit, v.prev_avg_annuity,
    b.bureau_count, b.bureau_active_ratio, b.bureau_overdue_ratio, b.bureau_avg_credit,
    b.bureau_max_overdue_amt, b.bureau_avg_debt
  FROM k LEFT JOIN i USING (SK_ID_CURR) LEFT JOIN c USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
    LEFT JOIN v USING (SK_ID_CURR) LEFT JOIN b USING (SK_ID_CURR)
)
SELECT * FROM alt
