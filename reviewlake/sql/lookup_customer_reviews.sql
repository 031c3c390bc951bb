-- All reviews of the customer with the most serving-cleaned reviews.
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
), pick AS (SELECT customer_id FROM serving WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, customer_id LIMIT 1)
SELECT customer_id, review_date, review_id, product_id, star_rating, review_body, verified_purchase FROM rbc WHERE customer_id = (SELECT customer_id FROM pick)
