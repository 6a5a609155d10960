-- Global decision per logged scoring.
SELECT DISTINCT log_id, model_version, score,
  CASE WHEN score IS NULL THEN NULL WHEN score <= 3e-1 THEN 'APPROVE' WHEN score <= 6e-1 THEN 'REVIEW' ELSE 'REJECT' END AS decision
FROM score_log
