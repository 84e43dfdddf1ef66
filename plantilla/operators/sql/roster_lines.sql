WITH r AS (
  SELECT DISTINCT p.equipo, p.nombre AS jugador, p.posicion, n.dorsal
  FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
)
SELECT CAST(row_number() OVER (ORDER BY equipo COLLATE "C", dorsal, jugador COLLATE "C") AS INTEGER) AS line_no,
       'Equipo: ' || equipo || ', Jugador: ' || jugador || ', Posicion: ' || posicion || ', Dorsal: ' || CAST(dorsal AS VARCHAR) AS text
FROM r
