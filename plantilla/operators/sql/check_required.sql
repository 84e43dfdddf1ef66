SELECT arrival_id, CASE WHEN nombre IS NULL THEN 'null_name' ELSE 'null_team' END AS reason
FROM signing_feed WHERE nombre IS NULL OR equipo IS NULL
