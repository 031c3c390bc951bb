-- The four daily boards after the whole feed streamed in.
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
)
SELECT board, review_date, product_id, customer_id, review_count FROM boards
