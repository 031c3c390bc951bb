-- Raw rows the serving rules drop, with the first failing reason.
WITH t AS (
  SELECT *,
    regexp_replace(review_date, '^\s+|\s+$', '', 'g') AS s,
    regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS c,
    regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS r
  FROM review_feed
), typed AS (
  SELECT src_file, src_line, review_id, product_id,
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
)
SELECT src_file, src_line, review_id,
  CASE WHEN review_id IS NULL THEN 'missing_review_id' WHEN product_id IS NULL THEN 'missing_product_id'
       WHEN star_rating IS NULL THEN 'bad_star_rating' ELSE 'bad_review_date' END AS reason
FROM typed
WHERE review_id IS NULL OR product_id IS NULL OR star_rating IS NULL OR review_date IS NULL
