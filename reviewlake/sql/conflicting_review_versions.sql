-- Review ids with two or more distinct payloads.
SELECT review_id, count(DISTINCT (product_id, customer_id, star_rating, review_date, verified_purchase, review_body)) AS versions,
  count(*) AS feed_rows, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM review_feed WHERE review_id IS NOT NULL GROUP BY review_id
HAVING count(DISTINCT (product_id, customer_id, star_rating, review_date, verified_purchase, review_body)) >= 2
