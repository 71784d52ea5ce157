-- Every account with a known role, with role and linked employee details.
SELECT u.id_usuario, u.username, u.email, u.estado AS estado_usuario, u.fecha_ultimo_login,
       u.intentos_fallidos, u.bloqueado, r.nombre AS rol, r.nivel_acceso,
       e.nombres || ' ' || e.apellidos AS nombre_empleado, e.codigo_empleado, d.nombre AS departamento
FROM usuarios u
JOIN roles r ON r.id_rol = u.id_rol
LEFT JOIN empleados e ON e.id_empleado = u.id_empleado
LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
LEFT JOIN departamentos d ON d.id_departamento = p.id_departamento
