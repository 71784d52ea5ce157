-- Employees, their accounts and their attendance per department.
WITH accounts AS (
    SELECT id_empleado, count(*) AS cuentas, count(*) FILTER (bloqueado) AS bloqueadas FROM usuarios GROUP BY id_empleado
), days AS (
    SELECT id_empleado, count(*) AS dias, sum(horas_trabajadas) AS horas FROM asistencia GROUP BY id_empleado
)
SELECT p.id_departamento, count(*) AS empleados, count(*) FILTER (e.estado = 'activo') AS activos,
       CAST(coalesce(sum(a.cuentas), 0) AS BIGINT) AS cuentas, CAST(coalesce(sum(a.bloqueadas), 0) AS BIGINT) AS bloqueadas,
       CAST(coalesce(sum(d.dias), 0) AS BIGINT) AS dias_registrados,
       CAST(coalesce(sum(d.horas), 0) AS DECIMAL(26, 2)) AS horas_trabajadas
FROM empleados e
LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
LEFT JOIN accounts a ON a.id_empleado = e.id_empleado
LEFT JOIN days d ON d.id_empleado = e.id_empleado
GROUP BY p.id_departamento
