-- Each different payload of each review in order of arrival, and the fields that differ from the one before.
WITH seen AS (
  SELECT review_id, product_id, customer_id, star_rating, review_date, verified_purchase, review_body, min(seen_at) AS first_seen_at
  FROM (SELECT review_id, product_id, customer_id, star_rating, review_date, verified_purchase, review_body, arrived_at AS seen_at FROM review_feed
        UNION ALL SELECT review_id, product_id, customer_id, star_rating, review_date, verified_purchase, review_body, sent_at FROM review_resends)
  WHERE review_id IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER versions AS version,
    lag(product_id) OVER versions AS before_product_id,
    lag(customer_id) OVER versions AS before_customer_id,
    lag(star_rating) OVER versions AS before_star_rating,
    lag(review_date) OVER versions AS before_review_date,
    lag(verified_purchase) OVER versions AS before_verified_purchase,
    lag(review_body) OVER versions AS before_review_body
  FROM seen
  WINDOW versions AS (PARTITION BY review_id ORDER BY first_seen_at,
    encode(product_id) NULLS FIRST, encode(customer_id) NULLS FIRST, encode(star_rating) NULLS FIRST, encode(review_date) NULLS FIRST, encode(verified_purchase) NULLS FIRST, encode(review_body) NULLS FIRST)
)
SELECT review_id, version, first_seen_at, product_id, customer_id, star_rating, review_date, verified_purchase, review_body,
  CASE WHEN version > 1 THEN concat_ws(',',
    CASE WHEN product_id IS DISTINCT FROM before_product_id THEN 'product_id' END,
    CASE WHEN customer_id IS DISTINCT FROM before_customer_id THEN 'customer_id' END,
    CASE WHEN star_rating IS DISTINCT FROM before_star_rating THEN 'star_rating' END,
    CASE WHEN review_date IS DISTINCT FROM before_review_date THEN 'review_date' END,
    CASE WHEN verified_purchase IS DISTINCT FROM before_verified_purchase THEN 'verified_purchase' END,
    CASE WHEN review_body IS DISTINCT FROM before_review_body THEN 'review_body' END) END AS changed_fields
FROM numbered
