-- Monthly attendance per employee over stored attendance.
SELECT a.id_empleado,
       e.nombres || ' ' || e.apellidos AS empleado,
       CAST(year(a.fecha) AS INTEGER) AS anio,
       CAST(month(a.fecha) AS INTEGER) AS mes,
       count(*) AS dias_registrados,
       count(*) FILTER (WHERE a.estado = 'presente') AS dias_presente,
       count(*) FILTER (WHERE a.estado = 'ausente') AS dias_ausente,
       count(*) FILTER (WHERE a.estado = 'permiso') AS dias_permiso,
       CAST(sum(a.horas_trabajadas) AS DECIMAL(26, 2)) AS total_horas_trabajadas,
       CAST(sum(a.horas_extra) AS DECIMAL(26, 2)) AS total_horas_extra
FROM asistencia a
JOIN empleados e ON e.id_empleado = a.id_empleado
GROUP BY a.id_empleado, e.nombres, e.apellidos, year(a.fecha), month(a.fecha)
