SELECT review_id, marketplace, customer_id, product_id, product_category, star_rating, helpful_votes, verified_purchase, review_headline, review_body, review_date, source_file, split_part(source_file, '/', 1) AS part_category, split_part(source_file, '/', 2) AS part_year
FROM reviews WHERE starts_with(source_file, 'Books/2015/') OR starts_with(source_file, 'Toys/2014/')
