-- Rows per arrival delay in days (UTC arrival day minus serving review day), with the cumulative share.
WITH typed AS (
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
), d AS (
  SELECT CAST(CAST(timezone('UTC', arrived_at) AS DATE) - review_date AS INTEGER) AS delay_days, count(*) AS feed_rows
  FROM typed WHERE review_date IS NOT NULL GROUP BY 1
)
SELECT delay_days, feed_rows,
  sum(feed_rows) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(feed_rows) OVER () AS cumulative_share
FROM d
