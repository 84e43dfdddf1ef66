WITH held AS (
  SELECT DISTINCT p.equipo, n.dorsal
  FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
)
SELECT t.equipo, t.players, coalesce(h.numbers, 0) AS numbers, h.max_dorsal, coalesce(h.overflow, 0) AS overflow
FROM (SELECT equipo, count(*) AS players FROM squad_players GROUP BY equipo) t
LEFT JOIN (SELECT equipo, count(*) AS numbers, max(dorsal) AS max_dorsal, count(*) FILTER (WHERE dorsal >= 13) AS overflow
           FROM held GROUP BY equipo) h USING (equipo)
