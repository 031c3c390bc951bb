-- Answers of every valid customer review request, newest reviews first.
WITH serving AS (
  SELECT * FROM (
  SELECT arrived_at, review_id, product_id,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(c AS DOUBLE)) AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(r AS DOUBLE)) AS INTEGER) END AS star_rating,
    CASE
      WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND s NOT LIKE '0000%'
        THEN try_strptime(s, '%Y-%m-%d')
      WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
        THEN coalesce(try_strptime(s, '%m-%d-%y'), try_strptime(s, '%d-%m-%y'))
      WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
        THEN coalesce(try_strptime(s, '%m/%d/%y'), try_strptime(s, '%d/%m/%y'))
      WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') AND s NOT LIKE '0000%'
        THEN try_strptime(s, '%Y/%m/%d')
    END::DATE AS review_date,
    coalesce(verified_purchase = '1', false) AS verified_purchase,
    review_body
  FROM (SELECT *,
          regexp_replace(review_date, '^\s+|\s+$', '', 'g') AS s,
          regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS c,
          regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS r
        FROM review_feed)
  ) WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL AND review_date IS NOT NULL
), rbc AS (
  SELECT customer_id, review_date, review_id, product_id, star_rating, review_body, verified_purchase FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, review_date, review_id
      ORDER BY encode(product_id) DESC NULLS LAST, star_rating DESC NULLS LAST, encode(review_body) DESC NULLS LAST,
               verified_purchase DESC NULLS LAST) AS rn
    FROM serving WHERE customer_id IS NOT NULL) WHERE rn = 1
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY review_date DESC, encode(review_id) DESC) AS position
  FROM rbc
), checked AS (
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
SELECT c.request_id, CAST(p.position AS INTEGER) AS position, p.customer_id, p.review_date, p.review_id, p.product_id,
       p.star_rating, p.review_body, p.verified_purchase
FROM checked c JOIN pos p ON TRY_CAST(c.customer_id AS BIGINT) = p.customer_id
WHERE c.valid AND c.route = '/customer/{customer_id}/reviews'
