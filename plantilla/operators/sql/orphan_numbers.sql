SELECT DISTINCT jugador, dorsal FROM squad_numbers
WHERE jugador NOT IN (SELECT nombre FROM squad_players)
