-- the nine fields typed; a field that fails is NULL and sets malformed
WITH raw AS (SELECT * FROM signing_feed), t AS (
  SELECT arrival_id,
    CASE WHEN regexp_matches(edad, '^[+-]?[0-9]+$') THEN TRY_CAST(edad AS INTEGER) END AS edad_t,
    CASE WHEN regexp_matches(altura, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(altura AS DECIMAL(38,2)) END AS altura_w,
    CASE WHEN regexp_matches(valor, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(valor AS DECIMAL(38,2)) END AS valor_w,
    CASE WHEN regexp_matches(fichado, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(regexp_extract(fichado, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(fichado, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(fichado, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(fichado, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$') THEN TRY_CAST(regexp_extract(fichado, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$', 3) || '-' || lpad(regexp_extract(fichado, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(fichado, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(fichado, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$') THEN TRY_CAST(regexp_extract(fichado, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$', 3) || '-' || lpad(regexp_extract(fichado, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(fichado, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(fichado, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$') THEN TRY_CAST(fichado AS DATE) END AS fichado_t,
    raw.*
  FROM raw
), ok AS (
  SELECT *,
    CASE WHEN abs(altura_w) < 100000000 THEN CAST(altura_w AS DECIMAL(10,2)) END AS altura_t,
    CASE WHEN abs(valor_w) < 100000000 THEN CAST(valor_w AS DECIMAL(10,2)) END AS valor_t,
    coalesce(length(rtrim(nombre)) > 50, false) AS nombre_bad,
    coalesce(length(rtrim(posicion)) > 20, false) AS posicion_bad,
    coalesce(length(rtrim(pie)) > 15, false) AS pie_bad,
    coalesce(length(rtrim(equipo_anterior)) > 50, false) AS anterior_bad,
    coalesce(length(rtrim(equipo)) > 50, false) AS equipo_bad
  FROM t
), typed AS (
  SELECT arrival_id,
    CASE WHEN NOT nombre_bad THEN nombre END AS nombre,
    CASE WHEN NOT posicion_bad THEN posicion END AS posicion,
    edad_t AS edad, altura_t AS altura,
    CASE WHEN NOT pie_bad THEN pie END AS pie,
    fichado_t AS fichado,
    CASE WHEN NOT anterior_bad THEN equipo_anterior END AS equipo_anterior,
    valor_t AS valor,
    CASE WHEN NOT equipo_bad THEN equipo END AS equipo,
    (nombre_bad OR posicion_bad OR pie_bad OR anterior_bad OR equipo_bad
     OR (edad IS NOT NULL AND edad_t IS NULL) OR (altura IS NOT NULL AND altura_t IS NULL)
     OR (valor IS NOT NULL AND valor_t IS NULL) OR (fichado IS NOT NULL AND fichado_t IS NULL)) AS malformed
  FROM ok
)
SELECT * FROM typed
