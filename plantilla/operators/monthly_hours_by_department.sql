-- Monthly attendance rolled up by the department of each employee's position.
SELECT p.id_departamento,
       CAST(year(a.fecha) AS INTEGER) AS anio,
       CAST(month(a.fecha) AS INTEGER) AS mes,
       count(DISTINCT a.id_empleado) AS empleados,
       count(*) AS dias_registrados,
       count(*) FILTER (WHERE a.estado = 'presente') AS dias_presente,
       CAST(sum(a.horas_trabajadas) AS DECIMAL(26, 2)) AS total_horas_trabajadas,
       CAST(sum(a.horas_extra) AS DECIMAL(26, 2)) AS total_horas_extra
FROM asistencia a
JOIN empleados e ON e.id_empleado = a.id_empleado
LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
GROUP BY p.id_departamento, year(a.fecha), month(a.fecha)
