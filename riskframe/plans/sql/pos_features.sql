-- POS / cash loan completion and arrears per applicant.
SELECT SK_ID_CURR, CAST(count(MONTHS_BALANCE) AS BIGINT) AS pos_months,
    avg(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1e0 ELSE 0e0 END) AS pos_completed_ratio,
    CAST(max(SK_DPD) AS BIGINT) AS pos_max_dpd, avg(SK_DPD) AS pos_avg_dpd,
    avg(CNT_INSTALMENT_FUTURE) AS pos_avg_instalments_left
  FROM pos_cash_balances GROUP BY SK_ID_CURR
