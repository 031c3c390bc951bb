-- The product review table after applying every correction batch, oldest first.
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
), rbp AS (
  SELECT product_id, star_rating, review_id, review_date, customer_id, review_body, verified_purchase FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, star_rating, review_id
      ORDER BY review_date DESC NULLS LAST, customer_id DESC NULLS LAST, encode(review_body) DESC NULLS LAST,
               verified_purchase DESC NULLS LAST) AS rn
    FROM serving) WHERE rn = 1
), resent AS (
  SELECT * FROM (
  SELECT sent_at, batch_id, review_id, product_id,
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
        FROM review_resends)
  ) WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL AND review_date IS NOT NULL
), cand AS (
  SELECT product_id, star_rating, review_id, review_date, customer_id, review_body, verified_purchase, 0 AS src, NULL::TIMESTAMPTZ AS sent_at, NULL::BIGINT AS batch_id FROM rbp
  UNION ALL SELECT product_id, star_rating, review_id, review_date, customer_id, review_body, verified_purchase, 1, sent_at, batch_id FROM resent
)
SELECT product_id, star_rating, review_id, review_date, customer_id, review_body, verified_purchase FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, star_rating, review_id ORDER BY src DESC, sent_at DESC, batch_id DESC, review_date DESC NULLS LAST, customer_id DESC NULLS LAST, encode(review_body) DESC NULLS LAST, verified_purchase DESC NULLS LAST) AS rn FROM cand
) WHERE rn = 1
