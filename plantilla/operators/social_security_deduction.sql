-- Employee social-security contribution at 4.83 percent of salary plus bonus.
SELECT id_empleado,
       CAST(round((salario_base + bonificacion_decreto) * CAST(0.0483 AS DECIMAL(4, 4)), 2) AS DECIMAL(10, 2)) AS igss_empleado
FROM empleados
