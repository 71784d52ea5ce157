-- Account requests loaded as account rows with the declared defaults.
SELECT (SELECT max(id_usuario) FROM usuarios) + row_number() OVER (ORDER BY seq) AS id_usuario,
       username, email, password_hash, id_empleado, id_rol,
       true AS primer_login, true AS debe_cambiar_password, CAST(0 AS INTEGER) AS intentos_fallidos,
       false AS bloqueado, CAST(NULL AS TIMESTAMP) AS fecha_ultimo_login,
       TIMESTAMP '2024-06-30 12:00:00' AS fecha_creacion, TIMESTAMP '2024-06-30 12:00:00' AS fecha_modificacion,
       'pendiente' AS estado, CAST(NULL AS VARCHAR) AS token_recuperacion, CAST(NULL AS TIMESTAMP) AS fecha_expiracion_token
FROM (SELECT DISTINCT * FROM account_requests)
