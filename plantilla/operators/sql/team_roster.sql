SELECT DISTINCT p.equipo, p.nombre AS jugador, p.posicion, n.dorsal
FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
