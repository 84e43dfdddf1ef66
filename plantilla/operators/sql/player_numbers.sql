-- stored players joined to their distinct number rows by exact name
SELECT DISTINCT p.nombre, p.equipo, p.posicion, n.dorsal
FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
