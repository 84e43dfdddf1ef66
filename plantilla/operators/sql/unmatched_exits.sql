SELECT exit_id, nombre,
       CASE WHEN nombre NOT IN (SELECT nombre FROM squad_players) THEN 'unknown_player' ELSE 'no_destination' END AS problem
FROM squad_exits
WHERE nombre NOT IN (SELECT nombre FROM squad_players) OR (kind = 'transfer' AND to_equipo IS NULL)
