WITH t AS (SELECT DISTINCT equipo, substring(equipo, 1, 28) AS shown FROM squad_players),
s AS (SELECT shown, count(*) AS teams_sharing FROM t GROUP BY shown HAVING count(*) > 1)
SELECT t.equipo, t.shown, s.teams_sharing FROM t JOIN s USING (shown)
