SELECT p.equipo, p.nombre AS jugador, n.dorsal, count(*) AS n
FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
GROUP BY p.equipo, p.nombre, n.dorsal
HAVING count(*) > 1
