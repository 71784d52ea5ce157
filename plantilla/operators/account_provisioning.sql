-- The account table after creating accounts from the requests.
WITH RECURSIVE requests AS (
    SELECT row_number() OVER (ORDER BY seq) AS i, *,
           lower(strip_accents(rtrim(username))) AS k_user,
           lower(strip_accents(rtrim(email))) AS k_mail,
           (username IS NULL OR email IS NULL OR password_hash IS NULL OR id_rol IS NULL
            OR id_rol NOT IN (SELECT id_rol FROM roles)
            OR (id_empleado IS NOT NULL AND id_empleado NOT IN (SELECT id_empleado FROM empleados))) AS bad_ref
    FROM (SELECT DISTINCT * FROM account_requests)
), walk(i, users, mails, emps, created, seq, resultado) AS (
    SELECT 0,
           (SELECT list(lower(strip_accents(rtrim(username)))) FROM usuarios),
           (SELECT list(lower(strip_accents(rtrim(email)))) FROM usuarios),
           (SELECT coalesce(list(id_empleado) FILTER (WHERE id_empleado IS NOT NULL), []) FROM usuarios),
           0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
    UNION ALL
    SELECT r.i,
           CASE WHEN o.ok THEN list_append(w.users, r.k_user) ELSE w.users END,
           CASE WHEN o.ok THEN list_append(w.mails, r.k_mail) ELSE w.mails END,
           CASE WHEN o.ok AND r.id_empleado IS NOT NULL THEN list_append(w.emps, r.id_empleado) ELSE w.emps END,
           w.created + CASE WHEN o.ok THEN 1 ELSE 0 END,
           r.seq,
           CASE WHEN coalesce(list_contains(w.users, r.k_user), false) THEN 'ERROR: Ya existe un usuario con ese username'
                WHEN coalesce(list_contains(w.mails, r.k_mail), false) THEN 'ERROR: Ya existe un usuario con ese email'
                WHEN r.id_empleado IS NOT NULL AND list_contains(w.emps, r.id_empleado) THEN 'ERROR: El empleado ya tiene un usuario asignado'
                WHEN r.bad_ref THEN 'ERROR: referencia invalida'
                ELSE 'Usuario creado exitosamente' END
    FROM walk w
    JOIN requests r ON r.i = w.i + 1
    CROSS JOIN LATERAL (SELECT NOT coalesce(list_contains(w.users, r.k_user), false)
                               AND NOT coalesce(list_contains(w.mails, r.k_mail), false)
                               AND NOT (r.id_empleado IS NOT NULL AND list_contains(w.emps, r.id_empleado))
                               AND NOT r.bad_ref AS ok) o
), decided AS (
    SELECT w.seq, w.resultado,
           CASE WHEN w.resultado = 'Usuario creado exitosamente'
                THEN (SELECT max(id_usuario) FROM usuarios) + w.created END AS id_usuario
    FROM walk w WHERE w.i > 0
)
SELECT id_usuario, username, email, password_hash, id_empleado, id_rol, primer_login, debe_cambiar_password,
       intentos_fallidos, bloqueado, fecha_ultimo_login, fecha_creacion, fecha_modificacion, estado,
       token_recuperacion, fecha_expiracion_token
FROM usuarios
UNION ALL
SELECT d.id_usuario, r.username, r.email, r.password_hash, r.id_empleado, r.id_rol, true, true,
       CAST(0 AS INTEGER), false, CAST(NULL AS TIMESTAMP), r.submitted_at, r.submitted_at, 'pendiente',
       CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP)
FROM decided d JOIN requests r ON r.seq = d.seq
WHERE d.resultado = 'Usuario creado exitosamente'
