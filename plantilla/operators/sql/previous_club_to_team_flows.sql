SELECT equipo_anterior, equipo, count(*) AS signings, min(fichado) AS first_signed, max(fichado) AS last_signed
FROM squad_players WHERE equipo_anterior IS NOT NULL GROUP BY ALL
