-- Top ten verified reviewers, haters and backers of every review day.
WITH t AS (
  SELECT *,
    regexp_replace(review_date, '^\s+|\s+$', '', 'g') AS s,
    regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS c,
    regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS r
  FROM review_feed
), typed AS (
  SELECT review_id, product_id,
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
  FROM t
),
serving AS (
SELECT review_id, product_id, customer_id, star_rating, review_date, verified_purchase, review_body
FROM typed
WHERE review_id IS NOT NULL AND product_id IS NOT NULL
  AND star_rating IS NOT NULL AND review_date IS NOT NULL
)
, b AS (
  SELECT 'verified' AS board, review_date, customer_id FROM serving WHERE verified_purchase AND customer_id IS NOT NULL
  UNION ALL SELECT 'haters', review_date, customer_id FROM serving WHERE star_rating IN (1, 2) AND customer_id IS NOT NULL
  UNION ALL SELECT 'backers', review_date, customer_id FROM serving WHERE star_rating IN (4, 5) AND customer_id IS NOT NULL)
, d AS (SELECT board, review_date, customer_id, count(*) AS review_count FROM b GROUP BY ALL)
SELECT board, review_date, rank, customer_id, review_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY board, review_date ORDER BY review_count DESC, customer_id) AS INTEGER) AS rank FROM d)
WHERE rank <= 10
