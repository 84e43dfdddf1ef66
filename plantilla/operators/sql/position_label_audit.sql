SELECT s.posicion, s.rows, r.label
FROM (SELECT posicion, count(*) AS rows FROM signing_feed GROUP BY posicion) s
LEFT JOIN position_rules r ON lower(s.posicion) = lower(r.label)
