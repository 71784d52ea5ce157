-- Social-security contributions of active staff summed per department.
SELECT p.id_departamento,
       count(*) AS empleados,
       CAST(coalesce(sum(CAST(round((e.salario_base + e.bonificacion_decreto) * CAST(0.0483 AS DECIMAL(4, 4)), 2) AS DECIMAL(10, 2))), 0) AS DECIMAL(20, 2)) AS total_igss,
       count(*) FILTER (WHERE e.bonificacion_decreto IS NULL) AS sin_bonificacion
FROM empleados e
LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
WHERE e.estado = 'activo'
GROUP BY p.id_departamento
