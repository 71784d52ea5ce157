-- Child rows whose reference matches no parent row.
SELECT 'puestos' AS tabla, 'id_departamento' AS columna, CAST(c.id_puesto AS BIGINT) AS id_fila, CAST(c.id_departamento AS BIGINT) AS valor
FROM puestos c
WHERE c.id_departamento IS NOT NULL AND c.id_departamento NOT IN (SELECT id_departamento FROM departamentos WHERE id_departamento IS NOT NULL)
UNION ALL
SELECT 'empleados' AS tabla, 'id_puesto' AS columna, CAST(c.id_empleado AS BIGINT) AS id_fila, CAST(c.id_puesto AS BIGINT) AS valor
FROM empleados c
WHERE c.id_puesto IS NOT NULL AND c.id_puesto NOT IN (SELECT id_puesto FROM puestos WHERE id_puesto IS NOT NULL)
UNION ALL
SELECT 'usuarios' AS tabla, 'id_empleado' AS columna, CAST(c.id_usuario AS BIGINT) AS id_fila, CAST(c.id_empleado AS BIGINT) AS valor
FROM usuarios c
WHERE c.id_empleado IS NOT NULL AND c.id_empleado NOT IN (SELECT id_empleado FROM empleados WHERE id_empleado IS NOT NULL)
UNION ALL
SELECT 'usuarios' AS tabla, 'id_rol' AS columna, CAST(c.id_usuario AS BIGINT) AS id_fila, CAST(c.id_rol AS BIGINT) AS valor
FROM usuarios c
WHERE c.id_rol IS NOT NULL AND c.id_rol NOT IN (SELECT id_rol FROM roles WHERE id_rol IS NOT NULL)
UNION ALL
SELECT 'asistencia' AS tabla, 'id_empleado' AS columna, CAST(c.id_asistencia AS BIGINT) AS id_fila, CAST(c.id_empleado AS BIGINT) AS valor
FROM asistencia c
WHERE c.id_empleado IS NOT NULL AND c.id_empleado NOT IN (SELECT id_empleado FROM empleados WHERE id_empleado IS NOT NULL)
UNION ALL
SELECT 'nomina' AS tabla, 'id_empleado' AS columna, CAST(c.id_nomina AS BIGINT) AS id_fila, CAST(c.id_empleado AS BIGINT) AS valor
FROM nomina c
WHERE c.id_empleado IS NOT NULL AND c.id_empleado NOT IN (SELECT id_empleado FROM empleados WHERE id_empleado IS NOT NULL)
UNION ALL
SELECT 'bono_14' AS tabla, 'id_empleado' AS columna, CAST(c.id_bono14 AS BIGINT) AS id_fila, CAST(c.id_empleado AS BIGINT) AS valor
FROM bono_14 c
WHERE c.id_empleado IS NOT NULL AND c.id_empleado NOT IN (SELECT id_empleado FROM empleados WHERE id_empleado IS NOT NULL)
