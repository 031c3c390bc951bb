-- Rollup rule set: nulls judged on raw text, verified flag '1', then read.
SELECT product_id,
  CASE WHEN regexp_full_match(trim(customer_id, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(customer_id, E' \t\n\r\f\v') AS DOUBLE)) AS BIGINT) END AS customer_id,
  CASE WHEN regexp_full_match(trim(star_rating, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(star_rating, E' \t\n\r\f\v') AS DOUBLE) END AS star_rating,
  CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND review_date NOT LIKE '0000%'
       THEN try_strptime(review_date, '%Y-%m-%d')::DATE END AS review_date
FROM review_feed
WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL
  AND review_date IS NOT NULL AND verified_purchase = '1'
