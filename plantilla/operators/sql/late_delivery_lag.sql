WITH batches AS (
  SELECT batch_no, min(received_at) AS began, max(received_at) AS ended FROM signing_feed GROUP BY batch_no
), spans AS (
  SELECT *, min(began) OVER (ORDER BY batch_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM batches
)
SELECT s.batch_no, epoch_us(s.ended) - epoch_us(s.began) AS spread_us,
       avg(CASE WHEN f.received_at > s.later THEN 1.0 ELSE 0.0 END) AS late_share
FROM signing_feed f JOIN spans s USING (batch_no) GROUP BY ALL
