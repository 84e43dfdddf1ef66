WITH pn AS (
  SELECT DISTINCT p.nombre, p.equipo, p.posicion, n.dorsal
  FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
)
SELECT dorsal, nombre, posicion, equipo FROM pn
WHERE (equipo, dorsal) IN (SELECT equipo, dorsal FROM pn GROUP BY equipo, dorsal HAVING count(DISTINCT nombre) > 1)
