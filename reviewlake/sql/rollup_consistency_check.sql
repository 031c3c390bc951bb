-- Per product: verified total, sum of monthly counts, and whether they agree.
WITH rollup AS (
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
)
, m AS (SELECT product_id, year(review_date) AS y, month(review_date) AS mo, count(*) AS n FROM rollup GROUP BY ALL)
SELECT p.product_id, p.total_reviews, CAST(coalesce(s.monthly_sum, 0) AS BIGINT) AS monthly_sum,
       p.total_reviews = coalesce(s.monthly_sum, 0) AS matches
FROM (SELECT product_id, count(*) AS total_reviews FROM rollup GROUP BY product_id) p
LEFT JOIN (SELECT product_id, sum(n) AS monthly_sum FROM m GROUP BY product_id) s ON p.product_id IS NOT DISTINCT FROM s.product_id
