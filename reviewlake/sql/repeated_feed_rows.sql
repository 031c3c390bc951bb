-- Rows delivered more than once verbatim.
SELECT src_file, src_line, count(*) AS copies FROM review_feed GROUP BY ALL HAVING count(*) >= 2
