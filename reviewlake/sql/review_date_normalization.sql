-- Every distinct raw date text with the serving reading, its format, and the rollup reading.
WITH t AS (
  SELECT review_date AS raw, count(*) AS feed_rows FROM review_feed WHERE review_date IS NOT NULL GROUP BY 1
), s AS (
  SELECT *, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s FROM t
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND s NOT LIKE '0000%' THEN try_strptime(s, '%Y-%m-%d')::DATE END AS f1,
    CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}') THEN try_strptime(s, '%m-%d-%y')::DATE END AS f2,
    CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(s, '%m/%d/%y')::DATE END AS f3,
    CASE WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') AND s NOT LIKE '0000%' THEN try_strptime(s, '%Y/%m/%d')::DATE END AS f4,
    CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}') THEN try_strptime(s, '%d-%m-%y')::DATE END AS f5,
    CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(s, '%d/%m/%y')::DATE END AS f6
  FROM s
)
SELECT raw, coalesce(f1, f2, f3, f4, f5, f6) AS serving_date,
  CASE WHEN f1 IS NOT NULL THEN 'yyyy-M-d' WHEN f2 IS NOT NULL THEN 'M-d-yy' WHEN f3 IS NOT NULL THEN 'M/d/yy'
       WHEN f4 IS NOT NULL THEN 'yyyy/M/d' WHEN f5 IS NOT NULL THEN 'd-M-yy' WHEN f6 IS NOT NULL THEN 'd/M/yy' END AS matched_format,
  CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw NOT LIKE '0000%'
       THEN try_strptime(raw, '%Y-%m-%d')::DATE END AS rollup_date,
  feed_rows
FROM c
