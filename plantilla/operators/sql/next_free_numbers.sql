-- brute force: candidates 13 .. 13 + held + 3 cover the three lowest free numbers
WITH held AS (
  SELECT DISTINCT p.equipo, n.dorsal FROM squad_players p JOIN squad_numbers n ON n.jugador = p.nombre
), teams AS (
  SELECT t.equipo, (SELECT count(*) FROM held h WHERE h.equipo = t.equipo) AS nh FROM (SELECT DISTINCT equipo FROM squad_players) t
), cand AS (
  SELECT t.equipo, CAST(c.d AS INTEGER) AS dorsal FROM teams t, LATERAL range(13, 13 + t.nh + 3) c(d)
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.equipo = t.equipo AND h.dorsal = c.d)
)
SELECT equipo, CAST(k AS INTEGER) AS k, dorsal FROM (
  SELECT equipo, dorsal, row_number() OVER (PARTITION BY equipo ORDER BY dorsal) AS k FROM cand) WHERE k <= 3
