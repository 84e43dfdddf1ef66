SELECT exit_id, first_exit_id, CAST(floor((epoch_us(recorded_at) - epoch_us(first_at)) / 1000000) AS BIGINT) AS lag_seconds FROM (
  SELECT exit_id, recorded_at,
         first_value(exit_id) OVER w AS first_exit_id, first_value(recorded_at) OVER w AS first_at
  FROM squad_exits
  WINDOW w AS (PARTITION BY nombre, kind, to_equipo, effective_on ORDER BY recorded_at, exit_id))
WHERE exit_id <> first_exit_id
