-- Active employees and employees present on the report day.
SELECT (SELECT count(*) FROM empleados WHERE estado = 'activo') AS empleados_activos,
       (SELECT count(*) FROM asistencia WHERE fecha = DATE '2024-03-15' AND estado = 'presente') AS presentes_hoy
