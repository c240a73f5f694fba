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
per AS (SELECT product_category AS category, product_id, COUNT(*) AS n_reviews, AVG(star_rating) AS avg_rating
        FROM clean WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, n_reviews, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY n_reviews DESC, product_id ASC) AS rank FROM per
) WHERE rank <= 5
