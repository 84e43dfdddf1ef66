WITH classes AS (
  SELECT DISTINCT lower(label) AS label,
         CASE WHEN pref = 1 THEN 'goalkeeper' WHEN pref IN (2, 3, 4) THEN 'defence'
              WHEN pref IN (5, 8, 10) THEN 'midfield' WHEN pref IN (7, 9) THEN 'attack' END AS position_class
  FROM position_rules
), placed AS (
  SELECT p.*, c.position_class FROM squad_players p JOIN classes c ON lower(p.posicion) = c.label WHERE c.position_class IS NOT NULL
)
SELECT t.equipo, c.position_class, count(p.equipo) AS players,
       avg(CASE WHEN p.equipo IS NOT NULL THEN CASE WHEN p.nombre IN (SELECT jugador FROM squad_numbers WHERE dorsal < 13 AND jugador IS NOT NULL) THEN 1.0 ELSE 0.0 END END) AS core_share
FROM (SELECT DISTINCT equipo FROM squad_players) t
CROSS JOIN (SELECT unnest(['goalkeeper', 'defence', 'midfield', 'attack']) AS position_class) c
LEFT JOIN placed p ON p.equipo = t.equipo AND p.position_class = c.position_class
GROUP BY ALL
