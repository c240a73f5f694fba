SELECT * FROM (
  SELECT review_id, product_category, star_rating, verified_purchase, review_date, source_file,
         CASE WHEN (CASE WHEN regexp_full_match(trim(review_date), '\d{4}-\d{2}-\d{2}') AND NOT starts_with(trim(review_date), '0000') THEN TRY_CAST(trim(review_date) AS DATE) END) IS NULL THEN 'bad_date'
              WHEN NOT coalesce((CASE WHEN regexp_full_match(trim(star_rating), '[+-]?\d+') THEN TRY_CAST(trim(star_rating) AS INTEGER) END) BETWEEN 1 AND 5, false) THEN 'bad_rating'
              WHEN NOT coalesce(verified_purchase IN ('Y', 'N'), false) THEN 'bad_verified' END AS reason
  FROM reviews) WHERE reason IS NOT NULL
