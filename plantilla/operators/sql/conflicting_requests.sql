SELECT f.arrival_id, f.nombre, f.equipo, r.pref AS dorsal, p.nombre AS holder
FROM signing_feed f
JOIN position_rules r ON lower(f.posicion) = lower(r.label)
JOIN squad_players p ON p.equipo = f.equipo AND p.nombre <> f.nombre
JOIN (SELECT DISTINCT jugador, dorsal FROM squad_numbers) n ON n.jugador = p.nombre AND n.dorsal = r.pref
WHERE f.nombre IS NOT NULL AND f.equipo IS NOT NULL
