WITH classes AS (
  SELECT DISTINCT lower(label) AS label,
         CASE WHEN pref = 1 THEN 'goalkeeper' WHEN pref IN (2, 3, 4) THEN 'defence'
              WHEN pref IN (5, 8, 10) THEN 'midfield' WHEN pref IN (7, 9) THEN 'attack' END AS position_class
  FROM position_rules
), placed AS (
  SELECT p.*, c.position_class FROM squad_players p JOIN classes c ON lower(p.posicion) = c.label WHERE c.position_class IS NOT NULL
)
SELECT CAST(edad // 5 * 5 AS INTEGER) AS age_from, position_class, count(*) AS players,
       CAST(median(CAST(valor AS DOUBLE)) AS DECIMAL(11, 3)) AS valor_median, max(valor) AS valor_max
FROM placed GROUP BY ALL
