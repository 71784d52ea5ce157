-- Each account's last login under the web-login rule.
WITH counted AS (
    SELECT DISTINCT a.seq, a.ts, u.id_usuario
    FROM login_attempts a
    JOIN usuarios u ON lower(strip_accents(rtrim(u.username)))
                     = lower(strip_accents(rtrim(trim(a.username, ' ' || chr(9) || chr(10) || chr(13)))))
    WHERE a.credential_ok AND u.estado = 'activo' AND u.id_rol IN (SELECT id_rol FROM roles)
), last AS (
    SELECT id_usuario, arg_max(ts, seq) AS ts FROM counted GROUP BY id_usuario
)
SELECT u.id_usuario, coalesce(l.ts, u.fecha_ultimo_login) AS fecha_ultimo_login
FROM usuarios u LEFT JOIN last l ON l.id_usuario = u.id_usuario
