-- Every logged request with whether it can be answered, or why not.
WITH checked AS (
  SELECT *, reason IS NULL AS valid FROM (
    SELECT *, CASE
      WHEN route IN ('/product/{product_id}/reviews', '/product/{product_id}/reviews/{star_rating}') AND (product_id IS NULL OR product_id = '') THEN 'missing_product'
      WHEN route = '/product/{product_id}/reviews/{star_rating}' AND NOT coalesce(regexp_full_match(star_rating, '[+-]?[0-9]+'), false) THEN 'bad_star_rating'
      WHEN route = '/customer/{customer_id}/reviews' AND NOT (coalesce(regexp_full_match(customer_id, '[+-]?[0-9]+'), false)
                                  AND TRY_CAST(customer_id AS BIGINT) IS NOT NULL) THEN 'bad_customer_id'
      WHEN route IN ('/reviews/most_reviewed', '/customers/most_productive', '/customers/most_haters', '/customers/most_backers') AND NOT (coalesce(regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                                   AND review_date NOT LIKE '0000%'
                                   AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
      WHEN route IN ('/reviews/most_reviewed', '/customers/most_productive', '/customers/most_haters', '/customers/most_backers') AND "limit" IS NOT NULL
           AND NOT coalesce(regexp_full_match("limit", '\+?0*[1-9][0-9]*'), false) THEN 'bad_limit'
      WHEN route NOT IN ('/product/{product_id}/reviews', '/product/{product_id}/reviews/{star_rating}', '/customer/{customer_id}/reviews', '/reviews/most_reviewed', '/customers/most_productive', '/customers/most_haters', '/customers/most_backers') THEN 'unknown_route'
    END AS reason
    FROM api_requests)
)
SELECT request_id, route, valid, reason FROM checked
