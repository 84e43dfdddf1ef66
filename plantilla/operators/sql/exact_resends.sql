SELECT arrival_id, first_arrival_id FROM (
  SELECT arrival_id, min(arrival_id) OVER (PARTITION BY nombre, posicion, edad, altura, pie, fichado, equipo_anterior, valor, equipo) AS first_arrival_id
  FROM signing_feed)
WHERE arrival_id > first_arrival_id
