WITH c AS (
  SELECT fichado,
    CASE WHEN fichado IS NULL THEN 'null'
         WHEN regexp_full_match(fichado, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'day_first'
         WHEN regexp_full_match(fichado, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN 'day_first_dash'
         WHEN regexp_full_match(fichado, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'iso'
         ELSE 'other' END AS pattern
  FROM signing_feed
), d AS (
  SELECT pattern,
    CASE pattern
      WHEN 'day_first' THEN TRY_CAST(split_part(fichado, '/', 3) || '-' || lpad(split_part(fichado, '/', 2), 2, '0') || '-' || lpad(split_part(fichado, '/', 1), 2, '0') AS DATE)
      WHEN 'day_first_dash' THEN TRY_CAST(split_part(fichado, '-', 3) || '-' || lpad(split_part(fichado, '-', 2), 2, '0') || '-' || lpad(split_part(fichado, '-', 1), 2, '0') AS DATE)
      WHEN 'iso' THEN TRY_CAST(split_part(fichado, '-', 1) || '-' || lpad(split_part(fichado, '-', 2), 2, '0') || '-' || lpad(split_part(fichado, '-', 3), 2, '0') AS DATE) END AS parsed
  FROM c)
SELECT pattern, count(*) AS rows,
       CAST(sum(CASE WHEN pattern = 'null' THEN 0 WHEN pattern = 'other' THEN 1 WHEN parsed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS invalid
FROM d GROUP BY pattern
