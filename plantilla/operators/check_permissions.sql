-- Whether each account may perform each action in each module.
WITH modules AS (
    SELECT unnest(['dashboard', 'asistencia', 'permisos', 'vacaciones', 'empleados', 'nomina', 'bono14', 'aguinaldo',
                   'indemnizaciones', 'reportes', 'usuarios']) AS modulo
), actions AS (
    SELECT unnest(['crear', 'editar', 'eliminar', 'ver']) AS accion
)
SELECT u.id_usuario, u.username, m.modulo, a.accion,
       EXISTS (SELECT 1 FROM grants g WHERE g.modulo = m.modulo AND g.accion = a.accion
               AND lower(strip_accents(rtrim(g.username))) = lower(strip_accents(rtrim(u.username)))) AS permitido
FROM usuarios u, modules m, actions a
