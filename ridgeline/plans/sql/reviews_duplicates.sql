SELECT review_id, COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files
FROM reviews GROUP BY review_id HAVING COUNT(*) > 1
