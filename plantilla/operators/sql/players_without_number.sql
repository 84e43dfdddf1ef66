SELECT nombre, equipo, posicion FROM squad_players
WHERE nombre NOT IN (SELECT jugador FROM squad_numbers)
