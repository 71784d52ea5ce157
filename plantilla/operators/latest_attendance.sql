-- The ten most recently registered attendance rows with employee name and code.
SELECT a.id_asistencia, a.id_empleado, a.fecha, a.estado, a.horas_trabajadas, a.fecha_registro,
       e.nombres || ' ' || e.apellidos AS empleado, e.codigo_empleado,
       row_number() OVER (ORDER BY a.fecha_registro DESC, a.id_asistencia DESC) AS rango
FROM asistencia a
JOIN empleados e ON e.id_empleado = a.id_empleado
ORDER BY a.fecha_registro DESC, a.id_asistencia DESC
LIMIT 10
