WITH typed AS (
  SELECT review_id, CASE WHEN regexp_full_match(trim(review_date), '\d{4}-\d{2}-\d{2}') AND NOT starts_with(trim(review_date), '0000') THEN TRY_CAST(trim(review_date) AS DATE) END AS review_date, product_category,
         CASE WHEN regexp_full_match(trim(star_rating), '[+-]?\d+') THEN TRY_CAST(trim(star_rating) AS INTEGER) END AS star_rating, verified_purchase,
         CASE WHEN regexp_full_match(trim(helpful_votes), '[+-]?\d+') THEN TRY_CAST(trim(helpful_votes) AS INTEGER) END AS helpful_votes, product_id, source_file
  FROM reviews
),
clean AS (
  SELECT * FROM typed
  WHERE review_date IS NOT NULL AND star_rating BETWEEN 1 AND 5 AND verified_purchase IN ('Y', 'N')
),
l AS (SELECT review_date AS day, product_category AS category, COUNT(*) AS n_reviews, AVG(star_rating) AS avg_rating,
       AVG(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) AS p_verified FROM clean GROUP BY 1, 2),
d AS (SELECT DISTINCT ON (review_id) * FROM clean),
r AS (SELECT review_date AS day, product_category AS category, COUNT(*) AS n_reviews, AVG(star_rating) AS avg_rating,
       AVG(CASE WHEN verified_purchase = 'Y' THEN 1 ELSE 0 END) AS p_verified FROM d GROUP BY 1, 2)
SELECT coalesce(l.day, r.day) AS day, coalesce(l.category, r.category) AS category,
       CASE WHEN l.day IS NULL THEN 'right_only' WHEN r.day IS NULL THEN 'left_only'
            WHEN l.n_reviews = r.n_reviews AND abs(l.avg_rating - r.avg_rating) <= 1e-6
             AND abs(l.p_verified - r.p_verified) <= 1e-6 THEN 'match' ELSE 'mismatch' END AS status,
       l.n_reviews AS left_n, r.n_reviews AS right_n
FROM l FULL OUTER JOIN r ON l.day = r.day AND l.category IS NOT DISTINCT FROM r.category
