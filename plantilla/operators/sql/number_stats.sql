WITH j AS (
  SELECT p.*, n.dorsal FROM squad_players p
  JOIN (SELECT DISTINCT jugador, dorsal FROM squad_numbers) n ON n.jugador = p.nombre
  WHERE p.fichado > DATE '2025-01-01' AND n.dorsal < 13
), g AS (
  SELECT dorsal, min(fichado) AS fecha_minima_fichaje, count(*) AS qty,
       CAST(CAST((2 * sum(edad) * 10 + count(edad)) // (2 * count(edad)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(11,1)) AS prom_edad,
       CAST(CAST((2 * sum(CAST(altura * 100 AS BIGINT)) + count(altura)) // (2 * count(altura)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS prom_altura,
       CAST(round(max(valor)) AS BIGINT) AS valor_maximo
  FROM j GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY valor_maximo DESC, dorsal) AS INTEGER) AS linea
FROM g WHERE prom_edad IS NOT NULL AND prom_altura IS NOT NULL AND valor_maximo IS NOT NULL
