-- Required-field check and defaults for the enriched model's inputs.
SELECT SK_ID_CURR,
  (AMT_ANNUITY IS NOT NULL AND AMT_CREDIT IS NOT NULL AND AMT_GOODS_PRICE IS NOT NULL AND AMT_INCOME_TOTAL IS NOT NULL
   AND DAYS_BIRTH IS NOT NULL AND DAYS_EMPLOYED IS NOT NULL AND DAYS_ID_PUBLISH IS NOT NULL AND DAYS_REGISTRATION IS NOT NULL) AS is_valid,
  list_filter([CASE WHEN AMT_ANNUITY IS NULL THEN 'AMT_ANNUITY' END, CASE WHEN AMT_CREDIT IS NULL THEN 'AMT_CREDIT' END,
    CASE WHEN AMT_GOODS_PRICE IS NULL THEN 'AMT_GOODS_PRICE' END, CASE WHEN AMT_INCOME_TOTAL IS NULL THEN 'AMT_INCOME_TOTAL' END,
    CASE WHEN DAYS_BIRTH IS NULL THEN 'DAYS_BIRTH' END, CASE WHEN DAYS_EMPLOYED IS NULL THEN 'DAYS_EMPLOYED' END,
    CASE WHEN DAYS_ID_PUBLISH IS NULL THEN 'DAYS_ID_PUBLISH' END, CASE WHEN DAYS_REGISTRATION IS NULL THEN 'DAYS_REGISTRATION' END],
    lambda x: x IS NOT NULL) AS errors,
  CAST(AMT_INCOME_TOTAL AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(AMT_CREDIT AS DOUBLE) AS AMT_CREDIT,
  CAST(AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY, CAST(AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE,
  CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED,
  CAST(DAYS_REGISTRATION AS DOUBLE) AS DAYS_REGISTRATION, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH,
  CAST(EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1, CAST(EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2,
  CAST(EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3, coalesce(CAST(CNT_CHILDREN AS DOUBLE), 0e0) AS CNT_CHILDREN,
  coalesce(CAST(CNT_FAM_MEMBERS AS DOUBLE), 1e0) AS CNT_FAM_MEMBERS,
  coalesce(CAST(REGION_RATING_CLIENT AS DOUBLE), 2e0) AS REGION_RATING_CLIENT,
  coalesce(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE), 0e0) AS DAYS_LAST_PHONE_CHANGE,
  CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS OBS_30_CNT_SOCIAL_CIRCLE,
  CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS DEF_30_CNT_SOCIAL_CIRCLE
FROM loan_applications
