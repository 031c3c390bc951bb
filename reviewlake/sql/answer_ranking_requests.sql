-- Answers of every valid daily ranking request.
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
), boards AS (
  SELECT 'products' AS board, review_date, product_id, NULL::BIGINT AS customer_id, count(*) AS review_count
  FROM serving GROUP BY ALL
  UNION ALL SELECT 'verified', review_date, NULL, customer_id, count(*) FROM serving
  WHERE verified_purchase AND customer_id IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'haters', review_date, NULL, customer_id, count(*) FROM serving
  WHERE star_rating IN (1, 2) AND customer_id IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'backers', review_date, NULL, customer_id, count(*) FROM serving
  WHERE star_rating IN (4, 5) AND customer_id IS NOT NULL GROUP BY ALL
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY board, review_date ORDER BY review_count DESC, encode(product_id), customer_id) AS position
  FROM boards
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
), wanted AS (
  SELECT request_id, CAST(review_date AS DATE) AS day,
    CASE route WHEN '/reviews/most_reviewed' THEN 'products' WHEN '/customers/most_productive' THEN 'verified'
               WHEN '/customers/most_haters' THEN 'haters' ELSE 'backers' END AS board,
    coalesce(TRY_CAST("limit" AS HUGEINT), CASE WHEN "limit" IS NULL THEN 10 ELSE 9223372036854775807 END) AS lim
  FROM checked WHERE valid AND route IN ('/reviews/most_reviewed', '/customers/most_productive', '/customers/most_haters', '/customers/most_backers')
)
SELECT w.request_id, CAST(p.position AS INTEGER) AS position, p.review_date, p.product_id, p.customer_id, p.review_count
FROM wanted w JOIN pos p ON p.board = w.board AND p.review_date = w.day AND p.position <= w.lim
