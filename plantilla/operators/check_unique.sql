-- Rows sharing a primary or unique key value with another row of the same table.
SELECT 'departamentos' AS tabla, 'id_departamento' AS clave, CAST(id_departamento AS BIGINT) AS id_fila
FROM (SELECT id_departamento, count(*) OVER (PARTITION BY id_departamento) AS n FROM departamentos WHERE id_departamento IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'puestos' AS tabla, 'id_puesto' AS clave, CAST(id_puesto AS BIGINT) AS id_fila
FROM (SELECT id_puesto, count(*) OVER (PARTITION BY id_puesto) AS n FROM puestos WHERE id_puesto IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'roles' AS tabla, 'id_rol' AS clave, CAST(id_rol AS BIGINT) AS id_fila
FROM (SELECT id_rol, count(*) OVER (PARTITION BY id_rol) AS n FROM roles WHERE id_rol IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'roles' AS tabla, 'nombre' AS clave, CAST(id_rol AS BIGINT) AS id_fila
FROM (SELECT id_rol, count(*) OVER (PARTITION BY lower(strip_accents(rtrim(nombre)))) AS n FROM roles WHERE nombre IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'empleados' AS tabla, 'id_empleado' AS clave, CAST(id_empleado AS BIGINT) AS id_fila
FROM (SELECT id_empleado, count(*) OVER (PARTITION BY id_empleado) AS n FROM empleados WHERE id_empleado IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'empleados' AS tabla, 'codigo_empleado' AS clave, CAST(id_empleado AS BIGINT) AS id_fila
FROM (SELECT id_empleado, count(*) OVER (PARTITION BY lower(strip_accents(rtrim(codigo_empleado)))) AS n FROM empleados WHERE codigo_empleado IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'empleados' AS tabla, 'dpi' AS clave, CAST(id_empleado AS BIGINT) AS id_fila
FROM (SELECT id_empleado, count(*) OVER (PARTITION BY lower(strip_accents(rtrim(dpi)))) AS n FROM empleados WHERE dpi IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'usuarios' AS tabla, 'id_usuario' AS clave, CAST(id_usuario AS BIGINT) AS id_fila
FROM (SELECT id_usuario, count(*) OVER (PARTITION BY id_usuario) AS n FROM usuarios WHERE id_usuario IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'usuarios' AS tabla, 'username' AS clave, CAST(id_usuario AS BIGINT) AS id_fila
FROM (SELECT id_usuario, count(*) OVER (PARTITION BY lower(strip_accents(rtrim(username)))) AS n FROM usuarios WHERE username IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'usuarios' AS tabla, 'email' AS clave, CAST(id_usuario AS BIGINT) AS id_fila
FROM (SELECT id_usuario, count(*) OVER (PARTITION BY lower(strip_accents(rtrim(email)))) AS n FROM usuarios WHERE email IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'usuarios' AS tabla, 'id_empleado' AS clave, CAST(id_usuario AS BIGINT) AS id_fila
FROM (SELECT id_usuario, count(*) OVER (PARTITION BY id_empleado) AS n FROM usuarios WHERE id_empleado IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'asistencia' AS tabla, 'id_asistencia' AS clave, CAST(id_asistencia AS BIGINT) AS id_fila
FROM (SELECT id_asistencia, count(*) OVER (PARTITION BY id_asistencia) AS n FROM asistencia WHERE id_asistencia IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'asistencia' AS tabla, 'id_empleado,fecha' AS clave, CAST(id_asistencia AS BIGINT) AS id_fila
FROM (SELECT id_asistencia, count(*) OVER (PARTITION BY id_empleado, fecha) AS n FROM asistencia WHERE id_empleado IS NOT NULL AND fecha IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'nomina' AS tabla, 'id_nomina' AS clave, CAST(id_nomina AS BIGINT) AS id_fila
FROM (SELECT id_nomina, count(*) OVER (PARTITION BY id_nomina) AS n FROM nomina WHERE id_nomina IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'nomina' AS tabla, 'id_empleado,mes,anio' AS clave, CAST(id_nomina AS BIGINT) AS id_fila
FROM (SELECT id_nomina, count(*) OVER (PARTITION BY id_empleado, mes, anio) AS n FROM nomina WHERE id_empleado IS NOT NULL AND mes IS NOT NULL AND anio IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'bono_14' AS tabla, 'id_bono14' AS clave, CAST(id_bono14 AS BIGINT) AS id_fila
FROM (SELECT id_bono14, count(*) OVER (PARTITION BY id_bono14) AS n FROM bono_14 WHERE id_bono14 IS NOT NULL)
WHERE n > 1
UNION ALL
SELECT 'bono_14' AS tabla, 'id_empleado,anio' AS clave, CAST(id_bono14 AS BIGINT) AS id_fila
FROM (SELECT id_bono14, count(*) OVER (PARTITION BY id_empleado, anio) AS n FROM bono_14 WHERE id_empleado IS NOT NULL AND anio IS NOT NULL)
WHERE n > 1
