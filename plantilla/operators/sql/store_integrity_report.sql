WITH pn AS (
  SELECT DISTINCT p.nombre, p.equipo, n.dorsal
  FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
), pn_all AS (
  SELECT p.nombre, p.equipo, n.dorsal
  FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
), shared AS (
  SELECT equipo, dorsal FROM pn GROUP BY equipo, dorsal HAVING count(DISTINCT nombre) > 1
)
SELECT 'shared_numbers' AS check_name, (SELECT count(*) FROM pn JOIN shared USING (equipo, dorsal)) AS found
UNION ALL SELECT 'repeated_assignments', (SELECT count(*) FROM (SELECT 1 FROM pn_all GROUP BY equipo, dorsal, nombre HAVING count(*) > 1))
UNION ALL SELECT 'orphan_numbers', (SELECT count(*) FROM (SELECT DISTINCT jugador, dorsal FROM squad_numbers WHERE jugador NOT IN (SELECT nombre FROM squad_players)))
UNION ALL SELECT 'players_without_number', (SELECT count(*) FROM squad_players WHERE nombre NOT IN (SELECT jugador FROM squad_numbers))
UNION ALL SELECT 'multi_number_players', (SELECT count(*) FROM (SELECT nombre FROM pn GROUP BY nombre, equipo HAVING count(*) > 1))
