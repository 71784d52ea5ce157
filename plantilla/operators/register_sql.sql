-- Active employees with years of service from the view (4 decimals) and the
-- function (2 decimals), and the social-security contribution, at 2024-06-30.
WITH base AS (
    SELECT e.*, datediff('day', e.fecha_ingreso, DATE '2024-06-30') AS dias
    FROM empleados e
    WHERE e.estado = 'activo'
)
SELECT id_empleado, nombres || ' ' || apellidos AS nombre_completo,
       CAST(CAST(sign(dias) * ((2 * abs(dias) * 40000 + 1461) // 2922) AS DECIMAL(18, 0))
            * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(12, 4)) AS anios_servicio,
       CASE WHEN abs(sign(dias) * ((2 * abs(dias) * 400 + 1461) // 2922)) < 10000
            THEN CAST(CAST(sign(dias) * ((2 * abs(dias) * 400 + 1461) // 2922) AS DECIMAL(18, 0))
                      * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(4, 2)) END AS anios,
       CAST(round((salario_base + bonificacion_decreto) * CAST(0.0483 AS DECIMAL(4, 4)), 2) AS DECIMAL(10, 2)) AS igss_empleado
FROM base
