-- Raw rows the rollup rules drop: missing field, else unverified.
SELECT src_file, src_line, review_id,
  CASE WHEN review_id IS NULL OR product_id IS NULL OR star_rating IS NULL OR review_date IS NULL THEN 'missing_field'
       ELSE 'not_verified' END AS reason
FROM review_feed
WHERE review_id IS NULL OR product_id IS NULL OR star_rating IS NULL OR review_date IS NULL
   OR verified_purchase IS DISTINCT FROM '1'
