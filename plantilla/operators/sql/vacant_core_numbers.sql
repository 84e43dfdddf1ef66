SELECT t.equipo, CAST(d.dorsal AS INTEGER) AS dorsal
FROM (SELECT DISTINCT equipo FROM squad_players) t, range(1, 13) d(dorsal)
WHERE NOT EXISTS (
  SELECT 1 FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
  WHERE p.equipo = t.equipo AND n.dorsal = d.dorsal)
