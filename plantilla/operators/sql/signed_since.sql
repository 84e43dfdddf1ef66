SELECT nombre, equipo, fichado FROM squad_players WHERE fichado >= DATE '2025-01-01'
