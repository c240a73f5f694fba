WITH typed AS (
  SELECT review_id, CASE WHEN regexp_full_match(trim(review_date), '\d{4}-\d{2}-\d{2}') AND NOT starts_with(trim(review_date), '0000') THEN TRY_CAST(trim(review_date) AS DATE) END AS review_date, product_category,
         CASE WHEN regexp_full_match(trim(star_rating), '[+-]?\d+') THEN TRY_CAST(trim(star_rating) AS INTEGER) END AS star_rating, verified_purchase,
         CASE WHEN regexp_full_match(trim(helpful_votes), '[+-]?\d+') THEN TRY_CAST(trim(helpful_votes) AS INTEGER) END AS helpful_votes, product_id, source_file
  FROM reviews
),
clean AS (
  SELECT * FROM typed
  WHERE review_date IS NOT NULL AND star_rating BETWEEN 1 AND 5 AND verified_purchase IN ('Y', 'N')
)
SELECT product_category AS category, COUNT(*) AS n_reviews,
       COUNT(*) FILTER (WHERE star_rating = 1) AS n_1_star,
       COUNT(*) FILTER (WHERE star_rating = 2) AS n_2_star,
       COUNT(*) FILTER (WHERE star_rating = 3) AS n_3_star,
       COUNT(*) FILTER (WHERE star_rating = 4) AS n_4_star,
       COUNT(*) FILTER (WHERE star_rating = 5) AS n_5_star,
       COUNT(*) FILTER (WHERE star_rating = 5) / COUNT(*) AS p_5_star
FROM clean GROUP BY 1
