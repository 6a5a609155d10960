-- Loan applications projected onto the enriched model's 49 features.
SELECT SK_ID_CURR, coalesce(CAST(AMT_INCOME_TOTAL AS DOUBLE), 0e0) AS AMT_INCOME_TOTAL, coalesce(CAST(AMT_CREDIT AS DOUBLE), 0e0) AS AMT_CREDIT, coalesce(CAST(AMT_ANNUITY AS DOUBLE), 0e0) AS AMT_ANNUITY, coalesce(CAST(AMT_GOODS_PRICE AS DOUBLE), 0e0) AS AMT_GOODS_PRICE, coalesce(CAST(DAYS_BIRTH AS DOUBLE), 0e0) AS DAYS_BIRTH, coalesce(CAST(DAYS_EMPLOYED AS DOUBLE), 0e0) AS DAYS_EMPLOYED, coalesce(CAST(DAYS_REGISTRATION AS DOUBLE), 0e0) AS DAYS_REGISTRATION, coalesce(CAST(DAYS_ID_PUBLISH AS DOUBLE), 0e0) AS DAYS_ID_PUBLISH, coalesce(CAST(EXT_SOURCE_1 AS DOUBLE), 0e0) AS EXT_SOURCE_1, coalesce(CAST(EXT_SOURCE_2 AS DOUBLE), 0e0) AS EXT_SOURCE_2, coalesce(CAST(EXT_SOURCE_3 AS DOUBLE), 0e0) AS EXT_SOURCE_3, coalesce(CAST(CNT_CHILDREN AS DOUBLE), 0e0) AS CNT_CHILDREN, coalesce(CAST(CNT_FAM_MEMBERS AS DOUBLE), 0e0) AS CNT_FAM_MEMBERS, coalesce(CAST(REGION_RATING_CLIENT AS DOUBLE), 0e0) AS REGION_RATING_CLIENT, coalesce(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE), 0e0) AS DAYS_LAST_PHONE_CHANGE, coalesce(CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE), 0e0) AS OBS_30_CNT_SOCIAL_CIRCLE, coalesce(CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE), 0e0) AS DEF_30_CNT_SOCIAL_CIRCLE, 0e0 AS inst_count, 0e0 AS inst_avg_delay, 0e0 AS inst_max_delay, 0e0 AS inst_late_ratio, 0e0 AS inst_early_ratio, 0e0 AS inst_avg_payment_ratio, 0e0 AS inst_underpaid_ratio, 0e0 AS cc_months, 0e0 AS cc_avg_utilization, 0e0 AS cc_max_utilization, 0e0 AS cc_avg_balance, 0e0 AS cc_avg_drawings, 0e0 AS cc_avg_atm_drawings, 0e0 AS cc_avg_payment, 0e0 AS cc_max_dpd, 0e0 AS cc_avg_dpd, 0e0 AS pos_months, 0e0 AS pos_completed_ratio, 0e0 AS pos_max_dpd, 0e0 AS pos_avg_dpd, 0e0 AS pos_avg_instalments_left, 0e0 AS prev_app_count, 0e0 AS prev_approved_ratio, 0e0 AS prev_refused_ratio, 0e0 AS prev_avg_credit, 0e0 AS prev_avg_annuity, 0e0 AS bureau_count, 0e0 AS bureau_active_ratio, 0e0 AS bureau_overdue_ratio, 0e0 AS bureau_avg_credit, 0e0 AS bureau_max_overdue_amt, 0e0 AS bureau_avg_debt FROM loan_applications
