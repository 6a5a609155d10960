-- Loan applications with their history features, every gap filled with 0.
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
SELECT a.SK_ID_CURR, a.TARGET, coalesce(CAST(a.AMT_INCOME_TOTAL AS DOUBLE), 0e0) AS AMT_INCOME_TOTAL, coalesce(CAST(a.AMT_CREDIT AS DOUBLE), 0e0) AS AMT_CREDIT, coalesce(CAST(a.AMT_ANNUITY AS DOUBLE), 0e0) AS AMT_ANNUITY, coalesce(CAST(a.AMT_GOODS_PRICE AS DOUBLE), 0e0) AS AMT_GOODS_PRICE, coalesce(CAST(a.DAYS_BIRTH AS DOUBLE), 0e0) AS DAYS_BIRTH, coalesce(CAST(a.DAYS_EMPLOYED AS DOUBLE), 0e0) AS DAYS_EMPLOYED, coalesce(CAST(a.DAYS_REGISTRATION AS DOUBLE), 0e0) AS DAYS_REGISTRATION, coalesce(CAST(a.DAYS_ID_PUBLISH AS DOUBLE), 0e0) AS DAYS_ID_PUBLISH, coalesce(CAST(a.EXT_SOURCE_1 AS DOUBLE), 0e0) AS EXT_SOURCE_1, coalesce(CAST(a.EXT_SOURCE_2 AS DOUBLE), 0e0) AS EXT_SOURCE_2, coalesce(CAST(a.EXT_SOURCE_3 AS DOUBLE), 0e0) AS EXT_SOURCE_3, coalesce(CAST(a.CNT_CHILDREN AS DOUBLE), 0e0) AS CNT_CHILDREN, coalesce(CAST(a.CNT_FAM_MEMBERS AS DOUBLE), 0e0) AS CNT_FAM_MEMBERS, coalesce(CAST(a.REGION_RATING_CLIENT AS DOUBLE), 0e0) AS REGION_RATING_CLIENT, coalesce(CAST(a.DAYS_LAST_PHONE_CHANGE AS DOUBLE), 0e0) AS DAYS_LAST_PHONE_CHANGE, coalesce(CAST(a.OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE), 0e0) AS OBS_30_CNT_SOCIAL_CIRCLE, coalesce(CAST(a.DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE), 0e0) AS DEF_30_CNT_SOCIAL_CIRCLE, coalesce(CAST(alt.inst_count AS DOUBLE), 0e0) AS inst_count, coalesce(CAST(alt.inst_avg_delay AS DOUBLE), 0e0) AS inst_avg_delay, coalesce(CAST(alt.inst_max_delay AS DOUBLE), 0e0) AS inst_max_delay, coalesce(CAST(alt.inst_late_ratio AS DOUBLE), 0e0) AS inst_late_ratio, coalesce(CAST(alt.inst_early_ratio AS DOUBLE), 0e0) AS inst_early_ratio, coalesce(CAST(alt.inst_avg_payment_ratio AS DOUBLE), 0e0) AS inst_avg_payment_ratio, coalesce(CAST(alt.inst_underpaid_ratio AS DOUBLE), 0e0) AS inst_underpaid_ratio, coalesce(CAST(alt.cc_months AS DOUBLE), 0e0) AS cc_months, coalesce(CAST(alt.cc_avg_utilization AS DOUBLE), 0e0) AS cc_avg_utilization, coalesce(CAST(alt.cc_max_utilization AS DOUBLE), 0e0) AS cc_max_utilization, coalesce(CAST(alt.cc_avg_balance AS DOUBLE), 0e0) AS cc_avg_balance, coalesce(CAST(alt.cc_avg_drawings AS DOUBLE), 0e0) AS cc_avg_drawings, coalesce(CAST(alt.cc_avg_atm_drawings AS DOUBLE), 0e0) AS cc_avg_atm_drawings, coalesce(CAST(alt.cc_avg_payment AS DOUBLE), 0e0) AS cc_avg_payment, coalesce(CAST(alt.cc_max_dpd AS DOUBLE), 0e0) AS cc_max_dpd, coalesce(CAST(alt.cc_avg_dpd AS DOUBLE), 0e0) AS cc_avg_dpd, coalesce(CAST(alt.pos_months AS DOUBLE), 0e0) AS pos_months, coalesce(CAST(alt.pos_completed_ratio AS DOUBLE), 0e0) AS pos_completed_ratio, coalesce(CAST(alt.pos_max_dpd AS DOUBLE), 0e0) AS pos_max_dpd, coalesce(CAST(alt.pos_avg_dpd AS DOUBLE), 0e0) AS pos_avg_dpd, coalesce(CAST(alt.pos_avg_instalments_left AS DOUBLE), 0e0) AS pos_avg_instalments_left, coalesce(CAST(alt.prev_app_count AS DOUBLE), 0e0) AS prev_app_count, coalesce(CAST(alt.prev_approved_ratio AS DOUBLE), 0e0) AS prev_approved_ratio, coalesce(CAST(alt.prev_refused_ratio AS DOUBLE), 0e0) AS prev_refused_ratio, coalesce(CAST(alt.prev_avg_credit AS DOUBLE), 0e0) AS prev_avg_credit, coalesce(CAST(alt.prev_avg_annuity AS DOUBLE), 0e0) AS prev_avg_annuity, coalesce(CAST(alt.bureau_count AS DOUBLE), 0e0) AS bureau_count, coalesce(CAST(alt.bureau_active_ratio AS DOUBLE), 0e0) AS bureau_active_ratio, coalesce(CAST(alt.bureau_overdue_ratio AS DOUBLE), 0e0) AS bureau_overdue_ratio, coalesce(CAST(alt.bureau_avg_credit AS DOUBLE), 0e0) AS bureau_avg_credit, coalesce(CAST(alt.bureau_max_overdue_amt AS DOUBLE), 0e0) AS bureau_max_overdue_amt, coalesce(CAST(alt.bureau_avg_debt AS DOUBLE), 0e0) AS bureau_avg_debt
FROM loan_applications a LEFT JOIN alt ON a.SK_ID_CURR = alt.SK_ID_CURR
