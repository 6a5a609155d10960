-- The two applicants with the smallest ids, as stored.
SELECT * FROM borrowers ORDER BY applicant_id LIMIT 2
