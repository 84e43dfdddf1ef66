WITH g AS (
  SELECT pie, strftime(fichado, '%Y-%m') AS mes_fichaje, count(*) AS qty,
       CAST(CAST((2 * sum(edad) * 10 + count(edad)) // (2 * count(edad)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(11,1)) AS prom_edad,
       CAST(CAST((2 * sum(CAST(altura * 100 AS BIGINT)) + count(altura)) // (2 * count(altura)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS prom_altura,
       CAST(round(max(valor)) AS BIGINT) AS valor_maximo
  FROM squad_players
  WHERE fichado >= DATE '2025-01-01' AND pie IS NOT NULL AND valor IS NOT NULL
  GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY pie ORDER BY mes_fichaje) AS INTEGER) AS linea
FROM g WHERE prom_edad IS NOT NULL AND prom_altura IS NOT NULL AND valor_maximo IS NOT NULL
