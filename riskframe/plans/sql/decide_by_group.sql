-- Decision per logged scoring with the published age-band cut-offs.
WITH g AS (SELECT DISTINCT log_id, score, CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 45 THEN '31-45'
         WHEN age BETWEEN 46 AND 60 THEN '46-60' WHEN age BETWEEN 61 AND 120 THEN '61+'
         ELSE 'unknown' END AS age_group FROM score_log),
c AS (SELECT *, CASE age_group WHEN '18-30' THEN 4.56124e-1 WHEN '31-45' THEN 3.79617e-1 ELSE 3e-1 END AS cut_off FROM g)
SELECT log_id, age_group, cut_off, score,
  CASE WHEN score IS NULL THEN NULL WHEN score <= cut_off THEN 'APPROVE' WHEN score <= 6e-1 THEN 'REVIEW' ELSE 'REJECT' END AS decision
FROM c
