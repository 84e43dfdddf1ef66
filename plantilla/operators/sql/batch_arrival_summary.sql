WITH f AS (
  SELECT *, max(received_at) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM signing_feed)
SELECT batch_no, min(source_file) AS source_file, count(*) AS rows, min(received_at) AS first_received,
       max(received_at) AS last_received, min(arrival_id) AS first_arrival, max(arrival_id) AS last_arrival,
       count(*) FILTER (WHERE received_at < prior_max) AS late_rows
FROM f GROUP BY batch_no
