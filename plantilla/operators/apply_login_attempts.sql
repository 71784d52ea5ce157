-- Account state after all login attempts.
WITH attempts AS (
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
), changes AS (
    SELECT id_usuario,
           arg_max(intentos_fallidos, seq) AS c_after,
           arg_max(bloqueado, seq) AS b_after,
           max(ts) FILTER (WHERE resultado = 'Login exitoso') AS t_dummy,
           arg_max(ts, seq) FILTER (WHERE resultado = 'Login exitoso') AS last_login,
           bool_or(resultado = 'Login exitoso') AS any_success,
           max(ts) AS last_change
    FROM classified
    WHERE resultado IN ('Contraseña incorrecta', 'Login exitoso')
    GROUP BY id_usuario
), after AS (
    SELECT u.*,
           CASE WHEN c.id_usuario IS NOT NULL THEN c.c_after ELSE u.intentos_fallidos END AS new_count,
           CASE WHEN c.id_usuario IS NOT NULL THEN c.b_after ELSE u.bloqueado END AS new_lock,
           coalesce(c.last_login, u.fecha_ultimo_login) AS new_login,
           CASE WHEN coalesce(c.any_success, false) THEN false ELSE u.primer_login END AS new_first,
           c.id_usuario IS NOT NULL AS changed, c.last_change
    FROM usuarios u LEFT JOIN changes c ON c.id_usuario = u.id_usuario
)
SELECT id_usuario, CAST(new_count AS INTEGER) AS intentos_fallidos, new_lock AS bloqueado,
       new_login AS fecha_ultimo_login, new_first AS primer_login
FROM after
