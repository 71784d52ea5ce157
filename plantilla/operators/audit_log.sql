-- Activity-log rows of the authentication and account procedures.
WITH RECURSIVE attempts AS (
    SELECT DISTINCT * FROM login_attempts
), names AS (
    SELECT lower(strip_accents(rtrim(username))) AS name, count(*) AS n,
           any_value(id_usuario) AS id, any_value(estado) AS estado,
           coalesce(any_value(intentos_fallidos), 0) AS c0,
           coalesce(any_value(bloqueado), false) AS b0
    FROM usuarios GROUP BY 1
), matched AS (
    SELECT a.*, n.n, n.id, n.estado, n.c0, n.b0,
           CASE WHEN a.username IS NULL OR n.n IS NULL THEN 'Usuario no encontrado'
                WHEN n.n > 1 THEN 'error'
                WHEN n.estado IS NULL OR n.estado <> 'activo' THEN 'Usuario inactivo'
                WHEN n.b0 THEN 'Usuario bloqueado'
           END AS kind
    FROM attempts a LEFT JOIN names n ON n.name = lower(strip_accents(rtrim(a.username)))
), running AS (
    SELECT *, coalesce(credential_ok, false) AS ok,
           sum(CASE WHEN coalesce(credential_ok, false) THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq) AS s_cnt,
           sum(CASE WHEN coalesce(credential_ok, false) THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY seq) AS f_cnt
    FROM matched WHERE kind IS NULL
), at_success AS (
    SELECT *, max(CASE WHEN ok THEN f_cnt END) OVER (PARTITION BY id ORDER BY seq) AS g FROM running
), streaks AS (
    SELECT *, CASE WHEN NOT ok THEN f_cnt - coalesce(g, 0) + CASE WHEN s_cnt = 0 THEN c0 ELSE 0 END END AS streak
    FROM at_success
), locks AS (
    SELECT id, min(seq) AS lock_seq, arg_min(streak, seq) AS lock_count FROM streaks WHERE streak >= 4 GROUP BY id
), classified AS (
    SELECT seq, username, credential_ok, ts, ip_address,
           CASE WHEN n = 1 THEN id END AS id_usuario, kind AS resultado,
           CAST(CASE WHEN n = 1 THEN c0 END AS INTEGER) AS intentos_fallidos,
           CASE WHEN n = 1 THEN b0 END AS bloqueado
    FROM matched WHERE kind IS NOT NULL
    UNION ALL
    SELECT s.seq, s.username, s.credential_ok, s.ts, s.ip_address, s.id AS id_usuario,
           CASE WHEN s.seq > l.lock_seq THEN 'Usuario bloqueado' WHEN s.ok THEN 'Login exitoso'
                ELSE 'Contraseña incorrecta' END AS resultado,
           CAST(CASE WHEN s.seq > l.lock_seq THEN l.lock_count WHEN s.ok THEN 0 ELSE s.streak END AS INTEGER) AS intentos_fallidos,
           coalesce(s.seq >= l.lock_seq, false) AS bloqueado
    FROM streaks s LEFT JOIN locks l ON l.id = s.id
),
requests AS (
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
SELECT 'login_attempts' AS origen, seq, id_usuario,
       CASE WHEN resultado = 'Contraseña incorrecta' THEN 'LOGIN_FALLIDO' ELSE 'LOGIN_EXITOSO' END AS accion,
       'autenticacion' AS modulo,
       CASE WHEN resultado = 'Contraseña incorrecta' THEN 'Intento de login fallido' ELSE 'Login exitoso' END AS detalle,
       ip_address, ts AS fecha_accion
FROM classified WHERE resultado IN ('Contraseña incorrecta', 'Login exitoso')
UNION ALL
SELECT 'account_requests', d.seq, d.id_usuario, 'CREAR_USUARIO', 'usuarios', 'Usuario creado: ' || r.username,
       CAST(NULL AS VARCHAR), r.submitted_at
FROM decided d JOIN requests r ON r.seq = d.seq
WHERE d.resultado = 'Usuario creado exitosamente'
