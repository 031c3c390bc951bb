-- One row per load metric of the review feed.
WITH typed AS (
  SELECT src_file, src_line, verified_purchase AS raw_flag, review_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL AND review_date IS NOT NULL AS raw_complete, CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND review_date NOT LIKE '0000%' THEN try_strptime(review_date, '%Y-%m-%d') END AS iso_day, review_id, product_id,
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
), flags AS (
  SELECT *, raw_complete AND raw_flag IS NOT DISTINCT FROM '1' AS rollup_kept,
    review_id IS NOT NULL AND product_id IS NOT NULL AND star_rating IS NOT NULL AND review_date IS NOT NULL AS serving_kept,
    CASE WHEN review_id IS NULL THEN 'missing_review_id' WHEN product_id IS NULL THEN 'missing_product_id'
         WHEN star_rating IS NULL THEN 'bad_star_rating' WHEN review_date IS NULL THEN 'bad_review_date' END AS reason
  FROM typed
)
SELECT 'rows_read' AS metric, count(*) AS value FROM flags
UNION ALL SELECT 'rollup_kept', count(*) FILTER (WHERE rollup_kept) FROM flags
UNION ALL SELECT 'rollup_null_date', count(*) FILTER (WHERE rollup_kept AND iso_day IS NULL) FROM flags
UNION ALL SELECT 'serving_kept', count(*) FILTER (WHERE serving_kept) FROM flags
UNION ALL SELECT 'serving_null_customer', count(*) FILTER (WHERE serving_kept AND customer_id IS NULL) FROM flags
UNION ALL SELECT 'serving_rejected_missing_review_id', count(*) FILTER (WHERE reason = 'missing_review_id') FROM flags
UNION ALL SELECT 'serving_rejected_missing_product_id', count(*) FILTER (WHERE reason = 'missing_product_id') FROM flags
UNION ALL SELECT 'serving_rejected_bad_star_rating', count(*) FILTER (WHERE reason = 'bad_star_rating') FROM flags
UNION ALL SELECT 'serving_rejected_bad_review_date', count(*) FILTER (WHERE reason = 'bad_review_date') FROM flags
UNION ALL SELECT 'exact_repeat_rows', (SELECT count(*) FROM review_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM review_feed))
UNION ALL SELECT 'repeated_review_ids', (SELECT count(*) FROM (SELECT review_id FROM review_feed WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))
