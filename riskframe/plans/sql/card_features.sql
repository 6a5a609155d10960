-- Card utilisation, drawings, payments and arrears per applicant.
SELECT SK_ID_CURR, CAST(count(MONTHS_BALANCE) AS BIGINT) AS cc_months,
    avg(util) AS cc_avg_utilization, max(util) AS cc_max_utilization,
    avg(AMT_BALANCE) AS cc_avg_balance, avg(AMT_DRAWINGS_CURRENT) AS cc_avg_drawings,
    avg(AMT_DRAWINGS_ATM_CURRENT) AS cc_avg_atm_drawings, avg(AMT_PAYMENT_CURRENT) AS cc_avg_payment,
    CAST(max(SK_DPD) AS BIGINT) AS cc_max_dpd, avg(SK_DPD) AS cc_avg_dpd
  FROM (SELECT *, CASE WHEN AMT_CREDIT_LIMIT_ACTUAL <> 0 THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END AS util
        FROM card_statements)
  GROUP BY SK_ID_CURR
