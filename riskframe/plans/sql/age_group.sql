-- Age band of each logged scoring.
SELECT DISTINCT log_id, age, CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 45 THEN '31-45'
         WHEN age BETWEEN 46 AND 60 THEN '46-60' WHEN age BETWEEN 61 AND 120 THEN '61+'
         ELSE 'unknown' END AS age_group FROM score_log
