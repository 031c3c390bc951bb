-- For each product, the ten others with the most reviewers in common, ties to the lesser id.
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
, reviewed AS (SELECT DISTINCT customer_id, product_id FROM serving WHERE customer_id IS NOT NULL),
common AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_reviewers
  FROM reviewed a JOIN reviewed b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY common_reviewers DESC, encode(other_product_id)) AS rank FROM common)
SELECT product_id, rank, other_product_id, common_reviewers FROM ranked WHERE rank <= 10
