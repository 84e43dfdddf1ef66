SELECT arrival_id, received_at, CAST(epoch_us(prior_max) - epoch_us(received_at) AS BIGINT) AS behind_us FROM (
  SELECT arrival_id, received_at,
         max(received_at) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM signing_feed)
WHERE received_at < prior_max
