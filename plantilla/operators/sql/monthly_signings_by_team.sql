SELECT equipo, mes, signed, sum(signed) OVER (PARTITION BY equipo ORDER BY mes) AS running_total
FROM (SELECT equipo, strftime(fichado, '%Y-%m') AS mes, count(*) AS signed
      FROM squad_players WHERE fichado IS NOT NULL GROUP BY 1, 2)
