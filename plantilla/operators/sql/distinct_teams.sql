SELECT DISTINCT equipo FROM squad_players
