WITH pn AS (
  SELECT DISTINCT p.nombre, p.equipo, n.dorsal
  FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
)
SELECT nombre, equipo, count(*) AS n, list(dorsal ORDER BY dorsal) AS dorsales
FROM pn GROUP BY nombre, equipo HAVING count(*) > 1
