WITH pn AS (
  SELECT p.nombre, p.equipo, p.posicion, n.dorsal
  FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
), rep AS (
  SELECT DISTINCT equipo, dorsal FROM pn GROUP BY equipo, dorsal, nombre HAVING count(*) > 1
)
SELECT pn.equipo, pn.dorsal, pn.nombre, pn.posicion FROM pn JOIN rep USING (equipo, dorsal)
