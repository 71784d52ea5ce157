-- Active employees with position, department and years of service at 2024-06-30.
WITH base AS (
    SELECT e.*, p.nombre AS puesto, d.nombre AS departamento,
           datediff('day', e.fecha_ingreso, DATE '2024-06-30') AS dias
    FROM empleados e
    LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
    LEFT JOIN departamentos d ON d.id_departamento = p.id_departamento
    WHERE e.estado = 'activo'
)
SELECT id_empleado, codigo_empleado, nombres || ' ' || apellidos AS nombre_completo, dpi, numero_igss,
       puesto, departamento, salario_base, bonificacion_decreto, fecha_ingreso,
       CAST(CAST(sign(dias) * ((2 * abs(dias) * 40000 + 1461) // 2922) AS DECIMAL(18, 0))
            * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(12, 4)) AS anios_servicio
FROM base
