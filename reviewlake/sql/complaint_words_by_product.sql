-- Words whose share of a product's low reviews is at least twice that of its high ones; ten for each product.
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
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, star_rating, review_id
    ORDER BY review_date DESC NULLS LAST, customer_id DESC NULLS LAST, encode(review_body) DESC NULLS LAST, verified_purchase DESC NULLS LAST) AS rn
  FROM serving), stored AS (
SELECT product_id, star_rating, review_id, review_date, customer_id, review_body, verified_purchase FROM ranked WHERE rn = 1
), rated AS (
  SELECT product_id, star_rating <= 2 AS low,
    list_distinct(list_transform(regexp_extract_all(replace(review_body, '<br />', ' '), '\p{L}+'), lambda w: lower(w))) AS words
  FROM stored WHERE review_body IS NOT NULL AND star_rating IN (1, 2, 4, 5)
), totals AS (
  SELECT product_id, count(*) FILTER (low) AS l, count(*) FILTER (NOT low) AS h FROM rated GROUP BY ALL
), counts AS (
  SELECT product_id, word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS high_reviews
  FROM (SELECT product_id, low, unnest(words) AS word FROM rated) GROUP BY ALL
), words_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY low_reviews DESC, encode(word)) AS rank
  FROM counts JOIN totals USING (product_id)
  WHERE low_reviews > 0 AND low_reviews * h >= 2 * high_reviews * l)
SELECT product_id, rank, word, low_reviews, high_reviews FROM words_ranked WHERE rank <= 10
