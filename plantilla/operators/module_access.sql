-- Which active accounts may open which menu module.
WITH modules(modulo, requerido) AS (
    VALUES ('dashboard', NULL), ('asistencia', NULL), ('permisos', NULL), ('vacaciones', NULL),
           ('empleados', 2), ('nomina', 3), ('bono14', 3), ('aguinaldo', 3), ('indemnizaciones', 3),
           ('reportes', 4), ('usuarios', 4)
)
SELECT u.id_usuario, m.modulo,
       CASE WHEN m.requerido IS NULL THEN true ELSE coalesce(r.nivel_acceso >= m.requerido, false) END AS permitido
FROM usuarios u
CROSS JOIN modules m
LEFT JOIN roles r ON r.id_rol = u.id_rol
WHERE u.estado = 'activo'
